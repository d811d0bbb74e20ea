"""Amount columns: naming, scaling and zero filling."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A column holds an amount when its name is a two-character cell code.
CODE_NAME = re.compile(r"^[0-9A-Z]{2}$")


def amount_list(columns: dict[str, str]) -> Column:
    """Amount columns as one array of (code, amount), by ascending code; ``columns`` maps names to codes."""
    return F.array(*[F.struct(F.lit(code).alias("code"), F.col(name).alias("amount"))
                     for name, code in sorted(columns.items(), key=lambda c: c[1])]).alias("amounts")


def quoted(name: str) -> str:
    """A column name as a SQL identifier (codes like 1A or AS need quoting)."""
    return "`" + name.replace("`", "``") + "`"


def replace_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace some columns by SQL expressions in one projection, keeping column order."""
    return df.selectExpr(*[f"{exprs[c]} AS {quoted(c)}" if c in exprs else quoted(c)
                           for c in df.columns])


def code_columns(df: DataFrame) -> list[str]:
    """The amount columns of a frame: those named by a two-character code."""
    return [c for c in df.columns if CODE_NAME.match(c)]


def scale_thousands(df: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Express euro amounts in thousands, rounded half to even.

    Rounding happens per amount, before any metric sums them.  A missing
    amount stays missing; adding 0 clears the sign of a rounded -0.
    """
    codes = code_columns(df) if codes is None else codes
    return replace_columns(df, {c: f"rint({quoted(c)} / 1000D) + 0D" for c in codes})


def zero_fill(df: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Replace missing amounts by 0; columns the frame lacks are not added."""
    codes = code_columns(df) if codes is None else codes
    return replace_columns(df, {c: f"coalesce({quoted(c)}, 0D)" for c in codes})


def prefix_codes(df: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Rename each code column to ``_<code>`` so every name is a safe SQL name."""
    codes = code_columns(df) if codes is None else codes
    return df.withColumnsRenamed({c: f"_{c}" for c in codes})
