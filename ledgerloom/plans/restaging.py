"""Bring the staging table in line with archives that were overwritten under their old paths.

An ingest that remembers archives by path takes each path once, so it never
notices new content there.  This job reads the given archives again and
replaces what was staged from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import row_digest
from ledgerloom.plans.ingest import ingest_filings, open_delivery
from ledgerloom.sources.archives import DELIVERY_ANCHOR, archive_scan, outer_entries, zip_archives
from ledgerloom.sources.mapping import CodeMapping
from ledgerloom.sources.staging import staging_schema
from ledgerloom.sources.staging_table import replace_filings, staging_rows
from ledgerloom.workspace import fresh_dir


def _digests(filings: DataFrame, before: int) -> DataFrame:
    return filings.select("archive_path", row_digest(filings.dtypes).alias("row"),
                          F.lit(before).alias("before"), F.lit(1 - before).alias("after"))


def replace_archives(archives: DataFrame, mapping: CodeMapping, root: str, anchor: str = DELIVERY_ANCHOR) -> DataFrame:
    """Replace the filings staged from ``archives`` at ``root`` by those that the archives hold now.

    Returns per ``path`` how many staged filings stayed as they were
    (``n_kept``), went (``n_removed``) and came (``n_added``); one with changed
    values went and came.  An archive that can't be read now keeps its
    filings.  Where nothing changed, the table isn't rewritten.
    """
    spark, schema = archives.sparkSession, staging_schema(mapping.keys)
    work = fresh_dir(spark, "replaced_archives")
    archive_scan(outer_entries(zip_archives(archives), headers_only=True), anchor).select(
        F.col("path").alias("archive_path"), "readable").write.parquet(f"{work}/archives")
    seen = spark.read.parquet(f"{work}/archives")
    ingest_filings(open_delivery(archives, mapping, anchor)).write.parquet(f"{work}/filings")
    present = spark.read.schema(schema).parquet(f"{work}/filings")

    readable = seen.where("readable").select("archive_path")
    staged = staging_rows(spark, root, schema).select(*schema.names)
    rows = _digests(staged, 1).unionByName(_digests(present, 0)).groupBy("archive_path", "row").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    kept = F.least("before", "after")
    changes = rows.groupBy("archive_path").agg(
        F.sum("before").alias("staged"), F.sum(kept).alias("kept"),
        F.sum(F.col("before") - kept).alias("removed"), F.sum(F.col("after") - kept).alias("added"))
    count = {"n_kept": F.when(F.col("readable"), F.col("kept")).otherwise(F.col("staged")),
             "n_removed": F.when(F.col("readable"), F.col("removed")), "n_added": F.when(F.col("readable"), F.col("added"))}
    seen.join(changes, "archive_path", "left").select(
        F.col("archive_path").alias("path"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in count.items())).write.parquet(f"{work}/changes")
    result = spark.read.parquet(f"{work}/changes")
    if not result.where("n_removed + n_added > 0").isEmpty():
        replace_filings(present, root, readable)
    return result
