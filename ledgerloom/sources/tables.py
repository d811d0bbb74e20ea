"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``archives`` (delivery archives as binary rows), ``code_map`` (form
mapping), ``staged_filings`` (filings staged by earlier ingest runs) and
``legacy_extract`` (the second, legacy source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
