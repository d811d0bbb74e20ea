"""The staging dataset: wide filings, one row per staged copy.

On disk, amount columns are named ``c_<code in lower case>`` and the
dataset is partitioned by ``delivery_year`` and ``delivery_month``.  In
memory, jobs name amount columns by the upper-case code (``FL``, ``1A``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.scalars import pad_siren
from ledgerloom.operators.amounts import code_columns

# Identity tags of a filing that become columns, in column order.
IDENTITY_TAGS = [
    "siren", "denomination", "code_greffe", "num_depot", "date_depot",
    "date_cloture_exercice", "duree_exercice", "code_type_bilan", "code_motif",
]
LINEAGE = ["archive_path", "member"]
DELIVERY = ["delivery_year", "delivery_month"]

STAGED_CODE = re.compile(r"^c_([0-9a-z]{2})$")


def from_staging_layout(df: DataFrame) -> DataFrame:
    """Rename ``c_fl`` style columns to their upper-case code."""
    renames = {}
    for c in df.columns:
        m = STAGED_CODE.match(c)
        if m:
            renames[c] = m.group(1).upper()
    return df.withColumnsRenamed(renames)


def to_staging_layout(df: DataFrame) -> DataFrame:
    """Rename code columns to their ``c_<code>`` on-disk names."""
    return df.withColumnsRenamed({c: f"c_{c.lower()}" for c in code_columns(df)})


def staging_schema(codes: list[str]) -> T.StructType:
    """The fixed staging schema for a list of cell codes.

    Passing it on read keeps the delivery month as text ('08'), which
    partition discovery would otherwise read back as the integer 8.
    """
    fields = [T.StructField("filing_id", T.LongType())]
    fields += [T.StructField(t, T.StringType()) for t in IDENTITY_TAGS]
    fields += [T.StructField(f"c_{c.lower()}", T.DoubleType()) for c in codes]
    fields += [T.StructField(c, T.StringType()) for c in LINEAGE + DELIVERY]
    return T.StructType(fields)


def staged_filings(spark: SparkSession, path: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read staged filings with amount columns named by code."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return from_staging_layout(reader.parquet(path))


def staging_write(filings: DataFrame, path: str) -> None:
    """Append wide filings to the staging dataset, partitioned by delivery.

    Writing an empty frame adds no files.  Reruns append copies, which the
    per-close choice later resolves.
    """
    (to_staging_layout(filings).write.mode("append")
     .partitionBy(*DELIVERY).parquet(path))


def keyed_filings(staged: DataFrame) -> DataFrame:
    """Staged filings usable as panel rows: company id and closing date present.

    The company id is padded to 9 characters before any de-duplication, so a
    short id and its padded form are one company.  Column names resolve
    without regard to case, so the padded id replaces ``siren`` and the text
    as filed moves to ``siren_as_filed``.
    """
    return (staged
            .filter(F.col("siren").isNotNull() & F.col("date_cloture_exercice").isNotNull())
            .withColumn("siren_as_filed", F.col("siren"))
            .withColumn("SIREN", pad_siren("siren")))
