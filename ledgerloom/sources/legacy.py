"""The legacy source: one wide row per company and year, amounts in thousands.

Amount headers carry the cell code and a label (``c_fl_chiffre_d_affaires_net``
for cell ``FL``).  A header becomes an amount column named by its code when
that code has two characters, contains no ``1`` and is not ``PC``; other
headers keep their name and take no part in the formulas.  So the legacy
``1A`` (total depreciation) reads as 0 and legacy ``BS_Actif`` is gross,
which is how this panel has always been built.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import pad_siren

# Amount headers: "c_<code>_<label>" in the table, "<CODE> <label>" in a CSV.
LEGACY_HEADER = re.compile(r"^c_([0-9a-z]{2})_")
CSV_HEADER = re.compile(r"^(\S{2}) ")


def default_code_rule(code: str) -> bool:
    """Whether a header's code is taken as an amount column."""
    return "1" not in code and code != "PC"


def legacy_header_names(columns: list[str],
                        rule: Callable[[str], bool] = default_code_rule) -> dict[str, str]:
    """Map headers to their code; raise when two headers give one code."""
    renames: dict[str, str] = {}
    seen: dict[str, str] = {}
    for c in columns:
        m = LEGACY_HEADER.match(c) or CSV_HEADER.match(c)
        if not m:
            continue
        code = m.group(1).upper() if c.startswith("c_") else m.group(1)
        if not rule(code):
            continue
        if code in seen:
            raise ValueError(f"legacy headers {seen[code]!r} and {c!r} both name cell {code}")
        seen[code] = c
        renames[c] = code
    return renames


def legacy_load(legacy: DataFrame,
                rule: Callable[[str], bool] = default_code_rule) -> DataFrame:
    """Normalise the legacy extract: padded ``SIREN``, text ``year``, code columns.

    Every row is kept, including rows without a year; other columns pass
    through under their own names.
    """
    renames = legacy_header_names(legacy.columns, rule)
    rest = [F.col(c).alias(renames.get(c, c)) for c in legacy.columns
            if c not in ("siren", "annee_exercice")]
    return legacy.select(pad_siren(F.col("siren").cast("string")).alias("SIREN"),
                         F.col("annee_exercice").cast("string").alias("year"),
                         *rest)


def legacy_csv_scan(spark: SparkSession, path: str, siren_col: str = "SIREN",
                    year_col: str = "Années de l'exercice") -> DataFrame:
    """Read a legacy CSV extract with its header into the legacy table layout.

    Every column is read as text, so a blank year never turns the column into
    floats; the company id and year columns become ``siren`` and
    ``annee_exercice``, and amount headers (``<CODE> <label>``) are cast to
    double.
    """
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=True)
    amounts = [c for c in raw.columns if CSV_HEADER.match(c) or LEGACY_HEADER.match(c)]
    typed = raw.withColumns({c: F.col(c).try_cast("double") for c in amounts})
    return typed.withColumnsRenamed({siren_col: "siren", year_col: "annee_exercice"})
