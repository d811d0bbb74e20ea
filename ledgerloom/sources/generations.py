"""Tables that are rewritten as a whole from time to time, without a moment of absence.

Every rewrite fills a new folder, a generation, and then adds its name to a
small list; readers take the latest.  A rewrite that breaks off is never
listed, so nothing is lost or doubled.  Older generations are left alone: a
running job may still read them.  :func:`replaced_generations` names them for
whoever clears the storage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = "number long, name string"


def _listed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LISTED).parquet(f"{root}/generations")


def new_generation(root: str) -> str:
    """An unused folder for the next generation of the table at ``root``."""
    return f"{root}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder``, once it is complete, the generation that readers take."""
    last = -1
    if current_generation(spark, root):
        last = _listed(spark, root).agg(F.max("number")).first()[0]
    row = spark.range(1).select(F.lit(last + 1).cast("long").alias("number"), F.lit(folder.rpartition("/")[2]).alias("name"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/generations")


def current_generation(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest generation, or None for a table that doesn't exist yet."""
    try:
        last = _listed(spark, root).agg(F.max_by("name", "number")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last and f"{root}/{last}"


def replaced_generations(spark: SparkSession, root: str) -> DataFrame:
    """(``folder``) of every generation that a later one has replaced."""
    rows = _listed(spark, root)
    last = rows.agg(F.max("number").alias("last"))
    return rows.join(F.broadcast(last), F.col("number") < F.col("last")).select(
        F.concat(F.lit(f"{root}/"), "name").alias("folder"))
