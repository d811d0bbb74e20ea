"""Parsing filing documents with Spark's built-in ``from_xml``.

A document is ``bilans/bilan/{identite/<tag>text</tag>..., detail/page[@numero]/
liasse[@code, @m1..@mN]}``.  The schema declares every repeated element as an
array, so a document with one page, a page with one line or several
``bilan`` elements all parse the same way.  Identity is a map, so any tag
passes through.  Text is kept as written; an empty tag reads as NULL.  A
document that is not well-formed lands in the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SLOTS = 4
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def document_schema(n_slots: int = DEFAULT_SLOTS) -> T.StructType:
    line = T.StructType([T.StructField("_code", T.StringType())]
                        + [T.StructField(f"_m{i}", T.StringType())
                           for i in range(1, n_slots + 1)])
    page = T.StructType([T.StructField("_numero", T.StringType()),
                         T.StructField("liasse", T.ArrayType(line))])
    bilan = T.StructType([
        T.StructField("identite", T.MapType(T.StringType(), T.StringType())),
        T.StructField("detail", T.StructType([T.StructField("page", T.ArrayType(page))])),
    ])
    return T.StructType([T.StructField("bilan", T.ArrayType(bilan)),
                         T.StructField("_corrupt_record", T.StringType())])


# Columns of one parsed filing.
FILING_COLUMNS = ["archive_path", "member", "bilan_index", "identite", "pages"]


def _filing_struct(bilan, n_slots: int):
    """A bilan element as (identite, pages, lines), lines flattened across pages."""
    slots = [f"m{i}" for i in range(1, n_slots + 1)]

    def page(p):
        lines = F.transform(F.coalesce(p["liasse"], F.array()),
                            lambda ln: F.struct(ln["_code"].alias("code"),
                                                *[ln[f"_{s}"].alias(s) for s in slots]))
        return F.struct(p["_numero"].alias("numero"), lines.alias("lines"))

    def page_lines(p):
        return F.transform(F.coalesce(p["liasse"], F.array()),
                           lambda ln: F.struct(p["_numero"].alias("page"),
                                               ln["_code"].alias("code"),
                                               *[ln[f"_{s}"].alias(s) for s in slots]))

    raw_pages = F.coalesce(bilan["detail"]["page"], F.array())
    return F.struct(
        F.transform_values(bilan["identite"], lambda k, v: F.nullif(v, F.lit(""))).alias("identite"),
        F.transform(raw_pages, page).alias("pages"),
        F.flatten(F.transform(raw_pages, page_lines)).alias("lines"))


def parse_items(items: DataFrame, n_slots: int = DEFAULT_SLOTS) -> DataFrame:
    """Parse the filing documents among archive items, keeping every item.

    Adds ``well_formed`` (NULL for items that are not filing documents) and
    explodes each well-formed document into its filings: ``bilan_index``
    from 1 in document order, ``identite`` (map of identity tags, empty
    tags NULL), ``pages`` (numero and lines of code and slot texts) and
    ``_lines`` (every line with its page, in document order).  Other items
    keep one row with those columns NULL.  Item bytes are dropped once
    parsed.  The filings are shaped before they are exploded, so later
    filters read them as columns instead of recomputing them.
    """
    is_doc = ((F.col("level") == "member") & F.col("error").isNull()
              & F.coalesce(F.col("is_filing"), F.lit(False)))
    # from_xml stops at the end of the first root element, so what follows is judged before.
    doc = F.when(is_doc & F.col("well_formed"), F.from_xml(F.col("content").cast("string"),
                                    document_schema(n_slots), XML_OPTIONS))
    keep = [c for c in items.columns if c not in ("content", "well_formed")]
    parsed = items.select(*keep, "well_formed", doc.alias("_doc")).select(
        *keep,
        F.when(is_doc, F.col("well_formed") & F.col("_doc._corrupt_record").isNull()).alias("well_formed"),
        F.col("_doc.bilan").alias("_bilans"))
    shaped = F.transform(F.col("_bilans"), lambda b: _filing_struct(b, n_slots))
    exploded = parsed.select(
        *keep, "well_formed",
        F.posexplode_outer(F.when(F.col("well_formed"), shaped)).alias("_pos", "_b"))
    return exploded.select(
        *keep, "well_formed",
        F.when(F.col("_b").isNotNull(), F.col("_pos") + 1).cast("int").alias("bilan_index"),
        F.col("_b.identite").alias("identite"),
        F.col("_b.pages").alias("pages"),
        F.col("_b.lines").alias("_lines"))
