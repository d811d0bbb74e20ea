"""Find benchmark passages in documents through a distributed positional index.

The index holds one posting (term, document, position) for each document word
that some benchmark item uses, kept beside the documents it came from and
sorted by term within each part.  A passage is looked up by its two rarest
terms: their postings, shifted by the terms' places in the passage, must meet
at one start.  What is found that way is compared word by word.

Everything is DataFrame expressions.  A word is a run of ASCII letters and
digits and of any characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
#: The posting that closes a document: its position is the number of words.
END = ""
#: Stands for a NULL doc_id in joins.
NO_ID = -(1 << 63)


def text_words(text: Column) -> Column:
    """The words of a text as an array; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster one but also changes letters beyond ASCII.
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def item_words(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(``item``, ``item_id``, ``words``, ``span``) of each item; ``span`` is the length of its windows.

    Items without an id or without words are left out.
    """
    found = items.where("item_id is not null").select("item_id", text_words(F.col("text")).alias("words")).distinct()
    return stored(found.where("size(words) > 0").select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", "words",
        F.least(F.size("words"), F.lit(window)).alias("span")), "items")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc`` and ``_version``, which tell rows apart even if ids repeat."""
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                             "_version": F.xxhash64("text")})


def positional_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Postings (``term``, ``_doc``, ``_version``, ``position``) of the words that ``items`` use.

    Each row of ``docs`` also has a posting of ``END`` at its number of words.
    """
    terms = items.select(F.explode("words").alias("term")).distinct().unionByName(
        items.sparkSession.range(1).select(F.lit(END).alias("term")))
    tokens = keyed(docs).select("_doc", "_version", F.posexplode(
        F.array_append(text_words(F.col("text")), F.lit(END))).alias("position", "term"))
    postings = tokens.join(stored(terms, "terms"), "term")
    return stored(postings.sortWithinPartitions("term"), "postings")


def rarest_terms(index: DataFrame, items: DataFrame, count: int = 2) -> DataFrame:
    """(``term``, ``item``, ``place``, ``span``, ``size``): the ``count`` rarest terms of each window."""
    words = items.select("item", "span", F.size("words").alias("size"), F.posexplode("words").alias("place", "term"))
    known = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    first, last = F.greatest(F.col("place") - F.col("span") + 1, F.lit(0)), F.least("place", F.col("size") - F.col("span"))
    windows = words.join(known, "term").withColumn("window", F.explode(F.sequence(first, last)))
    window = Window.partitionBy("item", "window")
    # A window with a word that no document has occurs nowhere.
    windows = windows.withColumn("found", F.count("place").over(window)).where("found = span")
    return (windows.withColumn("rank", F.row_number().over(window.orderBy("postings", "place"))).where(F.col("rank") <= count)
            .select("term", "item", "place", "span", "size").distinct())


def _met(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Postings of anchor terms with ``start``, where the item would begin in the document."""
    found = index.join(stored(anchors, "anchors"), "term")
    return found.select("_doc", "_version", "item", "span", "size", "place", (F.col("position") - F.col("place")).alias("start"))


def phrase_matches(docs: DataFrame, index: DataFrame, items: DataFrame) -> DataFrame:
    """(``_doc``, ``_version``, ``item_id``, ``position``, ``span``) of each window of an item found in a document."""
    doc = ["_doc", "_version"]
    starts = _met(index, rarest_terms(index, items)).groupBy(*doc, "item", "span", "size", "start").agg(
        F.min("place").alias("least"), F.max("place").alias("most")).where("least < most or span = 1")
    places = stored(starts.groupBy(*doc).agg(F.collect_list(F.struct("item", "start", "size")).alias("places")), "places")
    texts = keyed(docs).select(*doc, "text").join(
        stored(places.select(*doc), "candidates"), doc, "left_semi").dropDuplicates(doc)
    texts = texts.join(places, doc).select(*doc, "places", text_words(F.col("text")).alias("words"))
    # Only the stretch that faces the item leaves the document's row.
    stretch = F.transform("places", lambda p: F.struct(
        p["item"].alias("item"), F.greatest(p["start"], F.lit(0)).alias("begin"), p["start"].alias("start"),
        F.slice("words", F.greatest(p["start"], F.lit(0)) + 1, F.greatest(
            p["size"] + F.least(p["start"], F.lit(0)), F.lit(0))).alias("facing")))
    faced = texts.select(*doc, F.explode(stretch).alias("s")).select(*doc, "s.*").join(
        stored(items.select("item", "item_id", "words", "span"), "item_words"), "item")
    skipped = F.col("begin") - F.col("start")
    windows = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("facing") - F.col("span"), F.lit(0))),
        lambda at: (at + F.col("span") <= F.size("facing"))
        & (F.slice("facing", at + 1, F.col("span")) == F.slice("words", at + skipped + 1, F.col("span"))))
    return faced.select(*doc, "item_id", "span", F.explode(windows).alias("at"), "begin").select(
        *doc, "item_id", (F.col("begin") + F.col("at")).alias("position"), "span")


def proximity_matches(index: DataFrame, items: DataFrame, slack: int = 3) -> DataFrame:
    """(``doc_id``, ``item_id``) where a window's rarest terms stand up to ``slack`` words off their distance.

    This also finds passages with a few words put in or left out.
    """
    met = _met(index, rarest_terms(index, items))
    order = Window.partitionBy("_doc", "_version", "item").orderBy("start", "place")
    close = (F.col("start") - F.lag("start").over(order) <= slack) & (F.col("place") != F.lag("place").over(order))
    found = met.withColumn("close", close).where("close or span = 1").join(items.select("item", "item_id"), "item")
    return found.select(F.nullif("_doc", F.lit(NO_ID)).alias("doc_id"), "item_id").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, *, window: int = WINDOW_WORDS,
                       least_share: float = 0.05) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated``) for each row of ``docs``.

    A word is hit when it lies in an occurrence of ``window`` consecutive words
    of an item, or of a shorter item's whole text.  A document is contaminated
    when ``least_share`` of its words or more are hit, and at least one.
    ``item_ids`` are the items found, as strings in order.  NULL and empty texts
    have no words.  Repeated rows each give a row.
    """
    doc = ["_doc", "_version"]
    items = item_words(items, window)
    index = positional_index(docs, items)
    matches = stored(phrase_matches(docs, index, items), "matches")
    positions = F.sequence("position", F.col("position") + F.col("span") - 1)
    hits = matches.select(*doc, F.explode(positions).alias("hit")).distinct().groupBy(*doc).agg(F.count("hit").alias("n_hit"))
    names = matches.groupBy(*doc).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    ends = index.where(F.col("term") == END).select(*doc, F.col("position").cast("long").alias("n_words"))
    found = ends.join(hits.join(names, doc), doc, "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return found.select(F.nullif("_doc", F.lit(NO_ID)).alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                        ((n_hit > 0) & (n_hit >= least_share * F.col("n_words"))).alias("contaminated"))
