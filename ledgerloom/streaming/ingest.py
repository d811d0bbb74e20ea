"""Archives as a stream of files: incremental ingest and running counts.

Archives arrive as files, or as Parquet files of archive rows, and are picked
up by Spark's file stream source, which records every file it has handed out in its checkpoint, so a
restart neither skips nor repeats an archive.  Each micro-batch goes through
the same per-archive ingest as the batch jobs; nothing in that chain keeps
state, so the only state is the file log and the counts below.

Late or corrected filings can displace any earlier winner of the panel, so
the panel itself is not maintained by a watermark: filings are streamed into
staging and the panel is refreshed from it (see :mod:`ledgerloom.plans.upsert`).

All queries run with an ``availableNow`` trigger: they process every
file present at start, in as many micro-batches as needed, and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.ingest import ingest_filings, open_delivery, rejected_filings
from ledgerloom.sources.archives import BINARY_FILE_SCHEMA, DELIVERY_ANCHOR
from ledgerloom.sources.mapping import CodeMapping
from ledgerloom.sources.staging import DELIVERY, staging_schema
from ledgerloom.sources.staging_table import arrivals_folder


def archive_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Every archive file (name containing '.zip') that appears under ``root``."""
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.zip*")
              .option("maxFilesPerTrigger", str(max_files_per_trigger))
              .load(root))
    return stream.withColumnRenamed("modificationTime", "modification_time")


def archive_row_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Every archive row of the Parquet files that appear at ``path``, a folder or one file."""
    # The stream source takes a plain path for a folder; a pattern may also name a file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(pattern))


def stream_ingest(archives: DataFrame, mapping: CodeMapping, staging: str,
                  checkpoint: str, anchor: str = DELIVERY_ANCHOR) -> None:
    """Append the filings of archives not seen before to the staging dataset.

    The Parquet file sink and the checkpoint together write each archive's
    filings exactly once.
    """
    filings = ingest_filings(open_delivery(archives, mapping, anchor))
    query = (filings.writeStream.format("parquet").outputMode("append")
             .partitionBy(*DELIVERY)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(staging))
    query.awaitTermination()


def incremental_ingest(archives: DataFrame, mapping: CodeMapping, root: str, staged: DataFrame | None = None,
                       anchor: str = DELIVERY_ANCHOR) -> None:
    """Append the filings of archives not taken before to the staging table at ``root``.

    An archive is known by its path.  The checkpoint beside the table remembers
    the paths of all runs, so an archive that comes again, in another file or
    after a restart, is left out.  So are those that rows of ``staged`` came from.
    """
    if staged is not None:
        known = staged.select(F.col("archive_path").alias("path")).distinct()
        archives = archives.join(known, "path", "left_anti")
    schema = staging_schema(mapping.keys)
    stream_ingest(archives.dropDuplicates(["path"]), mapping, arrivals_folder(archives.sparkSession, root, schema),
                  f"{root}/checkpoint", anchor)


def reject_counts(archives: DataFrame, mapping: CodeMapping, out: str,
                  checkpoint: str, anchor: str = DELIVERY_ANCHOR) -> DataFrame:
    """Running count of quarantined items per reason, kept in streaming state.

    The aggregation state lives in the checkpoint; every micro-batch adds
    the complete counts to the table at ``out`` under its id.  The latest batch
    counts, and one replayed after a failure adds equal rows, read as one.
    """
    rejects = rejected_filings(open_delivery(archives, mapping, anchor))
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    log = archives.sparkSession.read.schema("reason string, n long, batch_id long").parquet(out)
    latest = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(F.broadcast(latest), "batch_id").select("reason", "n").distinct()


def delivery_counts(archives: DataFrame, mapping: CodeMapping, out: str,
                    checkpoint: str, anchor: str = DELIVERY_ANCHOR) -> DataFrame:
    """Running count of accepted filings and distinct companies per delivery month.

    Each micro-batch adds its per-(month, company) counts to a log table
    under its own batch id; a replayed batch adds equal rows, read as one.  The
    counts at any time are the log rolled up per month, which
    makes the distinct company count exact.
    """
    filings = ingest_filings(open_delivery(archives, mapping, anchor))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*DELIVERY, "siren").agg(F.count(F.lit(1)).alias("n"))
         .withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out))

    query = (filings.writeStream.foreachBatch(log_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return running_delivery_counts(archives.sparkSession, out)


def running_delivery_counts(spark: SparkSession, out: str) -> DataFrame:
    """Roll the per-batch log up to filings and distinct companies per delivery month."""
    log = spark.read.schema("delivery_year string, delivery_month string, siren string, n long, batch_id long")
    return log.parquet(out).distinct().groupBy(*DELIVERY).agg(
        F.sum("n").alias("n_filings"),
        F.count_distinct("siren").alias("n_companies"))
