"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder), works
on all that the one before kept, and returns a DataFrame with the columns of
``documents``; the last returns the packed pieces.  ``run`` applies them, with
a table in the shared folder between each two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.contamination import find_contamination
from ledgerloom.llm.jobs import tokenizer_file
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import fit_quality, judge_quality
from ledgerloom.llm.repeated_spans import remove_repeated_spans
from ledgerloom.llm.storage import stored
from ledgerloom.sources.tables import read_table


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def set_apart(docs: DataFrame, needed: list[str]) -> DataFrame:
    """``docs`` with the columns that aren't ``needed`` under names that no operator uses."""
    return docs.select(*(_column(c).alias(c if c in needed else f"_other_{i}") for i, c in enumerate(docs.columns)))


def put_back(rows: DataFrame, docs: DataFrame, needed: list[str]) -> DataFrame:
    """The columns of ``docs``, which ``set_apart`` renamed, under their own names again."""
    return rows.select(*(F.col(c if c in needed else f"_other_{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    needed = ["doc_id", "text", "source", "lang"]
    apart = set_apart(docs, needed)
    return put_back(judge_quality(apart, fit_quality(apart, labels)).where("good"), docs, needed)


def numbered(docs: DataFrame, needed: list[str]) -> DataFrame:
    """``docs`` set apart and stored with ``_row``, a number of each row's own.

    Decisions are applied by it, so they reach rows whose ``doc_id`` is NULL or repeated.
    """
    return stored(set_apart(docs, needed).withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest ``doc_id``.

    Repeated rows are such a group.  A NULL ``doc_id`` counts as the greatest,
    and rows without words all stay.
    """
    needed = ["doc_id", "text"]
    rows = numbered(docs, needed)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0")
    linked = stored(rows.select("_row", "doc_id").join(
        found.select(F.col("doc_id").alias("_row"), "group_id"), "_row"), "linked")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row"))
    stay = linked.groupBy("group_id").agg(first.alias("first")).select("first._row")
    return put_back(rows.join(linked.join(stay, "_row", "left_anti"), "_row", "left_anti"), docs, needed)


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut from each text the spans that earlier documents hold.

    What a cut leaves of a character in its middle becomes U+FFFD.
    """
    needed = ["doc_id", "text", "n_chars"]
    cut = remove_repeated_spans(set_apart(docs, needed))
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).withColumn("n_chars", F.when(
        F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return put_back(cut, docs, needed)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows whose text holds benchmark passages."""
    needed = ["doc_id", "text"]
    rows = numbered(docs, needed)
    found = find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return put_back(rows.join(found.where("contaminated").select(F.col("doc_id").alias("_row")), "_row", "left_anti"),
                    docs, needed)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated spans", drop_repeated_spans),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
