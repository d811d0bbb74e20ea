"""The form mapping: which slot of which form line holds each cell code.

A mapping row ``(key, col_number, starting_from)`` says that cell ``key`` is
slot ``m<col_number>`` of the line whose code is ``starting_from``.  The
mapping is validated once, before any extraction: keys must be unique
two-character codes, ``DI`` (net result) must be one of them, and slot
numbers must be 1 or more.  Being unique two-character codes, there are at
most 36 * 36 keys, so the validated mapping is small enough to compile
into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAPPING_COLUMNS = ["key", "col_number", "starting_from"]
# Slots m1..m4 that every form line can carry.
MIN_SLOTS = 4


@dataclass(frozen=True)
class CodeMapping:
    """A validated mapping, in key order."""

    cells: tuple[tuple[str, int, str], ...]

    @property
    def keys(self) -> list[str]:
        return [k for k, _, _ in self.cells]

    @property
    def line_codes(self) -> list[str]:
        return sorted({s for _, _, s in self.cells})

    @property
    def n_slots(self) -> int:
        """Slots read from each line: at least the four a form line carries."""
        return max([MIN_SLOTS] + [n for _, n, _ in self.cells])

    def cell(self, key: str) -> tuple[int, str]:
        for k, n, s in self.cells:
            if k == key:
                return n, s
        raise KeyError(key)


def mapping_load(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a mapping table: its three columns with their types, and any others, such as ``page``, as they are."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(path)
    return df.withColumns({"key": F.col("key").cast("string"), "col_number": F.col("col_number").cast("int"),
                           "starting_from": F.col("starting_from").cast("string")})


def mapping_check(mapping: DataFrame) -> DataFrame:
    """Validate the mapping and return its three columns; raise when it is unusable.

    The checks run as one aggregation; nothing is collected unless the
    mapping is valid.
    """
    df = mapping.select(*MAPPING_COLUMNS)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("key").alias("n_keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("key") == "DI").alias("has_di"),
        F.count_if(F.length("key") != 2).alias("bad_length"),
        F.count_if(F.col("col_number").isNull() | (F.col("col_number") < 1)).alias("bad_slot"),
        F.count_if(F.col("starting_from").isNull()).alias("null_lines"),
    ).first()
    problems = []
    if stats["null_keys"] or stats["n_keys"] != stats["n"]:
        problems.append("a key is missing or occurs twice")
    if not stats["has_di"]:
        problems.append("DI is not a key")
    if stats["bad_length"]:
        problems.append("a key is not 2 characters")
    if stats["bad_slot"]:
        problems.append("col_number is null or below 1")
    if stats["null_lines"]:
        problems.append("starting_from is null")
    if problems:
        raise ValueError("invalid code mapping: " + "; ".join(problems))
    return df


def compile_mapping(mapping: DataFrame) -> CodeMapping:
    """Validate the mapping and bring it to the Spark driver.

    It defines a form, with one row per two-character key, and doesn't grow with the filings.
    """
    rows = mapping_check(mapping).orderBy("key").collect()
    return CodeMapping(tuple((r["key"], int(r["col_number"]), r["starting_from"]) for r in rows))


# Expected-result SQL (DuckDB) for a valid mapping: its three columns.
MAPPING_CHECK_SQL = "SELECT key, col_number, starting_from FROM code_map"
