"""The lasting staging table: each archive is appended once, small files are merged.

Daily deliveries append through a stream, whose checkpoint lies beside the
table.  It remembers every archive path taken, so a repeated or restarted run
adds nothing twice.  Each append leaves a file per task and month; compaction
rewrites the table with few files a month.

A generation of the table has two folders: ``compacted``, rows as the last
compaction wrote them, and ``arrivals``, what was appended since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources.generations import current_generation, new_generation, publish
from ledgerloom.sources.staging import DELIVERY

#: Bytes of a month's files for which compaction leaves one file.
FILE_BYTES = 128 << 20

PARTS = ["compacted", "arrivals"]


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.partitionBy(*DELIVERY).parquet(folder)


def open_staging(spark: SparkSession, root: str, schema: StructType) -> str:
    """The current generation's folder; an empty table is made where there is none."""
    folder = current_generation(spark, root)
    if folder is None:
        folder = new_generation(root)
        for part in PARTS:
            _write(spark.createDataFrame([], schema), f"{folder}/{part}")
        publish(spark, root, folder)
    return folder


def arrivals_folder(spark: SparkSession, root: str, schema: StructType) -> str:
    """Where an ingest appends."""
    return f"{open_staging(spark, root, schema)}/arrivals"


def _parts(spark: SparkSession, root: str, schema: StructType) -> list[DataFrame]:
    folder = open_staging(spark, root, schema)
    return [spark.read.schema(schema).parquet(f"{folder}/{part}") for part in PARTS]


def staging_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every staged filing, in the staging layout."""
    compacted, arrivals = _parts(spark, root, schema)
    return compacted.unionByName(arrivals)


def _month_folder() -> Column:
    """The folder of a file's delivery month, as ``delivery_year=2021/delivery_month=08``."""
    return F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)


def listed_files(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Per ``month_folder``: ``n_files`` and their ``n_bytes``.  Files are listed but not opened."""
    folder = open_staging(spark, root, schema)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([f"{folder}/{part}" for part in PARTS])
    return files.groupBy(_month_folder().alias("month_folder")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_metadata.file_size").alias("n_bytes"))


def month_files(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Per delivery month: ``n_filings``, ``n_files``, their ``n_bytes`` and the ``month_folder``."""
    files = [part.groupBy(*DELIVERY, "_metadata.file_path").agg(
        F.count(F.lit(1)).alias("n"), F.first("_metadata.file_size").alias("size"),
        F.first(_month_folder()).alias("month_folder")) for part in _parts(spark, root, schema)]
    return files[0].unionByName(files[1]).groupBy(*DELIVERY).agg(
        F.sum("n").alias("n_filings"), F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"),
        F.min("month_folder").alias("month_folder"))


def compact_staging(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rewrite the table with at most one file for each started 128 MB of a month's files.

    Returns per delivery month ``n_filings``, ``files_before`` and
    ``files_after``.  The rows stay as they are, NULLs and copies included, and
    a table that has no more files than that is left alone.  A run that breaks
    off changes nothing.  Run it between ingests, after one that has finished.
    """
    before = listed_files(spark, root, schema).withColumn(
        "wanted", F.least("n_files", F.ceil(F.col("n_bytes") / FILE_BYTES))).cache()
    if not before.where("n_files > wanted").isEmpty():
        compacted, arrivals = (part.withColumn("month_folder", _month_folder()) for part in _parts(spark, root, schema))
        rows, folder = compacted.unionByName(arrivals), new_generation(root)
        # One row a month, so broadcast; rows of a large month are spread over its files.
        placed = rows.join(F.broadcast(before), "month_folder").withColumn("_file", F.pmod(F.xxhash64("filing_id"), "wanted"))
        _write(placed.repartition(*DELIVERY, "_file").select(*schema.names), f"{folder}/compacted")
        _write(spark.createDataFrame([], schema), f"{folder}/arrivals")
        publish(spark, root, folder)
    after = month_files(spark, root, schema).withColumnRenamed("n_files", "files_after").drop("n_bytes")
    return before.join(after, "month_folder").select(*DELIVERY, "n_filings", F.col("n_files").alias("files_before"), "files_after")


def replace_filings(filings: DataFrame, root: str, archives: DataFrame) -> None:
    """Let ``filings`` take the place of every row staged from ``archives`` (column ``archive_path``).

    This rewrites the table, so hand over all archives that changed at once,
    between ingests.  Readers see the old rows until the new ones are complete.
    """
    spark, schema, folder = filings.sparkSession, filings.schema, new_generation(root)
    others = staging_rows(spark, root, schema).join(archives, "archive_path", "left_anti").select(*schema.names)
    _write(others.unionByName(filings).repartitionByRange(*DELIVERY, "filing_id"), f"{folder}/compacted")
    _write(spark.createDataFrame([], schema), f"{folder}/arrivals")
    publish(spark, root, folder)
