"""Scalar column functions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A slot value is a plain decimal number: optional sign, digits, optional
# fraction.  Anything else ("12,5", "1e3", "", " 7") is not an amount.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# A closing date is eight digits that form a real calendar date.
YYYYMMDD = r"^[0-9]{8}$"

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_siren(c: Column | str) -> Column:
    """Left-pad a company id with zeros to 9 characters, never truncating."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(9)), "0")


def calendar_year(date: Column | str) -> Column:
    """The panel year: the first four characters of the closing date, as text."""
    return F.substring(_col(date), 1, 4)


def closing_date(date: Column | str) -> Column:
    """The closing date as a DATE, or NULL unless it is a valid yyyyMMdd text."""
    date = _col(date)
    return F.when(date.rlike(YYYYMMDD), F.try_to_date(date, "yyyyMMdd"))


def is_valid_closing_date(date: Column | str) -> Column:
    return closing_date(date).isNotNull()


def fiscal_year(date: Column | str) -> Column:
    """Fiscal year of a closing date as text.

    A closing month after June belongs to that calendar year, otherwise to
    the year before.  NULL when the date is not a valid yyyyMMdd text.
    """
    return F.year(F.add_months(closing_date(date), -6)).cast("string")


def months_late(delivery_year: Column | str, delivery_month: Column | str,
                date: Column | str) -> Column:
    """Months between the closing month and the delivery month.

    NULL when the closing date is not a valid yyyyMMdd text or the delivery
    folder is not numeric.
    """
    d = closing_date(date)
    delivered = (_col(delivery_year).try_cast("int") * 12
                 + _col(delivery_month).try_cast("int"))
    return (delivered - (F.year(d) * 12 + F.month(d))).cast("int")


def round_half_even(x: Column | str) -> Column:
    """Round to a whole number, ties to even; adding 0.0 clears a -0.0 sign."""
    return F.rint(_col(x)) + F.lit(0.0)


def ratio(n: Column | str, d: Column | str) -> Column:
    """Float division that never raises.

    x/0 is +infinity or -infinity by the sign of x, and 0/0 is NULL, so the
    result stays meaningful under ANSI mode where '/' raises on zero.
    """
    n, d = _col(n), _col(d)
    return (F.when(d != 0, n / d)
            .when(n > 0, F.lit(POS_INF))
            .when(n < 0, F.lit(NEG_INF)))


def plain_number(text: Column | str) -> Column:
    """A slot text as a double: NULL when absent or not a plain decimal number."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def slot_amount(text: Column | str) -> Column:
    """A slot attribute as an amount: 0 when absent, NULL when not a number."""
    text = _col(text)
    return F.when(text.isNull(), F.lit(0.0)).otherwise(plain_number(text))


def rank_in(c: Column | str, order: list[str]) -> Column:
    """1-based position of a value in a priority list; NULL when unlisted."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in order]), _col(c)),
                    F.lit(0)).cast("int")


def is_finite(x: Column | str) -> Column:
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(POS_INF))


def row_digest(df_columns: list[tuple[str, str]]) -> Column:
    """A SHA-256 digest of a row's values, for grouping equal rows cheaply.

    ``df_columns`` is (name, type) pairs as in ``DataFrame.dtypes``.  Rows
    with equal values, NULLs included, get equal digests; -0.0 counts as 0.0,
    as in grouping.  Only the 32-byte digest travels through a shuffle
    instead of the whole row.
    """
    fields = []
    for name, kind in df_columns:
        col = F.col(name)
        if kind in ("double", "float"):
            col = col + F.lit(0.0)
        fields.append(col.alias(name))
    return F.sha2(F.to_json(F.struct(*fields)), 256)
