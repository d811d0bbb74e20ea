"""Writing results: the panel, its CSV export and the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def panel_sort(panel: DataFrame) -> DataFrame:
    """Order the panel by SIREN, then year, with a range-partitioned global sort."""
    return panel.orderBy("SIREN", "year")


def parquet_export(panel: DataFrame, path: str) -> None:
    """Write the panel as Parquet to a new folder, ordered by SIREN then year.

    The output is a folder of files; it is never partitioned by company,
    which would create one folder per company.
    """
    panel_sort(panel).write.parquet(path)


def csv_export(panel: DataFrame, path: str, header: bool = False, infinite_as_null: bool = False) -> None:
    """Write the panel to a new folder as CSV in the dialect bulk database loaders expect.

    Double-quote quoting, backslash escape, comma separator and LF line ends.
    Loaders take a header row for data, so there is none unless asked for.
    Infinite ratios print as 'Infinity' and '-Infinity', or as NULL if asked for.
    """
    if infinite_as_null:
        doubles = [name for name, kind in panel.dtypes if kind == "double"]
        panel = panel.withColumns({c: F.when(F.abs(c) != float("inf"), F.col(c)) for c in doubles})
    (panel_sort(panel).write
     .option("header", header).option("quote", '"').option("escape", "\\")
     .option("sep", ",").option("lineSep", "\n").csv(path))


def write_quarantine(rejects: DataFrame, path: str, run: str) -> DataFrame:
    """Add one run's quarantine list to the table at ``path`` and return that list.

    Each run has a folder of its own there, so runs never mix or replace each other.
    """
    target = f"{path}/run={run}"
    rejects.write.parquet(target)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(target)
