"""Tables between the steps of an operator: their storage and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.workspace import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet where every executor can read them.

    Spark knows the size of what it reads back.  So it broadcasts a side of a
    join only up to ``spark.sql.autoBroadcastJoinThreshold`` bytes, and splits
    the skewed keys of larger ones.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def wider(rows: DataFrame, added: str) -> StructType:
    """The schema of ``rows`` with the columns of a DDL string after its own."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])
