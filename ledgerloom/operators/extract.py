"""From parsed filings to identity, lines, cells and reject reasons.

A parsed filing keeps all of its lines in one row, so everything here is a
per-row expression over arrays: no join and no shuffle.  The mapping is
compiled into the expressions (see :class:`CodeMapping`): the filing's
mapped lines become a map from line code to slot amounts, and each cell is
a lookup in it.  The long-table form (lines joined to the mapping, then pivoted back)
is kept in :func:`mapping_join` and :func:`filing_pivot` for callers that
hold lines as rows; both forms give the same cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import (
    PLAIN_NUMBER,
    is_valid_closing_date,
    slot_amount,
)
from ledgerloom.operators.amounts import quoted
from ledgerloom.sources.mapping import CodeMapping
from ledgerloom.sources.staging import IDENTITY_TAGS

FILING_KEY = ["archive_path", "member", "bilan_index"]
# Pages that carry the accounts the panel needs: liabilities, income statement.
ACCOUNT_PAGES = ["02", "03"]


def _slots(n_slots: int) -> list[str]:
    return [f"m{i}" for i in range(1, n_slots + 1)]


def identity_column(tag: str) -> Column:
    return F.col("identite")[tag]


def filing_identity(filings: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """One column per known identity tag; NULL when the tag is absent or empty."""
    tags = IDENTITY_TAGS if tags is None else tags
    return filings.select(*FILING_KEY, *[identity_column(t).alias(t) for t in tags])


def all_lines(n_slots: int) -> Column:
    """Every line of the filing, in document order, with its page number."""
    slots = _slots(n_slots)
    return F.flatten(F.transform(
        "pages",
        lambda p: F.transform(p["lines"], lambda ln: F.struct(
            p["numero"].alias("page"), ln["code"].alias("code"),
            *[ln[s].alias(s) for s in slots]))))


def filing_lines(filings: DataFrame, n_slots: int = 4) -> DataFrame:
    """One row per line: line_no from 1 across pages, slots as numbers.

    A slot is 0 when its attribute is absent and NULL when the text is not
    a plain decimal number (such as '12,5').
    """
    slots = _slots(n_slots)
    exploded = filings.select(*FILING_KEY, F.posexplode(all_lines(n_slots)).alias("_i", "_l"))
    return exploded.select(*FILING_KEY, (F.col("_i") + 1).cast("int").alias("line_no"),
                           F.col("_l.page").alias("page"), F.col("_l.code").alias("code"),
                           *[slot_amount(F.col(f"_l.{s}")).alias(s) for s in slots])


def unmapped_slots(filings: DataFrame, mapping: DataFrame, n_slots: int = 4) -> DataFrame:
    """(``code``, ``slot``, ``code_mapped``, ``n_lines``, ``n_filings``): filled slots that no key reads.

    A slot counts as filled whatever its text.  ``n_lines`` counts lines,
    repeats included, ``n_filings`` the filings that hold one.  ``code_mapped``
    tells whether the mapping reads another slot of the same line.  Lines
    without a code are left out.
    """
    cells = F.flatten(F.transform(F.filter(all_lines(n_slots), lambda ln: ln["code"].isNotNull()), lambda ln: F.filter(
        F.array(*[F.when(ln[s].isNotNull(), F.struct(ln["code"].alias("code"), F.lit(i).alias("slot")))
                  for i, s in enumerate(_slots(n_slots), 1)]), lambda cell: cell.isNotNull())))
    # In order, a filing's first cell of each kind differs from the one before it.
    ordered = filings.select(F.array_sort(cells).alias("_cells"))
    each = ordered.select("_cells", F.posexplode("_cells").alias("_i", "_cell"))
    first = ~F.col("_cell").eqNullSafe(F.try_element_at("_cells", F.when(F.col("_i") > 0, F.col("_i"))))
    counts = each.select("_cell.code", "_cell.slot", first.alias("_first")).groupBy("code", "slot").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("_first").alias("n_filings"))
    read = mapping.select(F.col("starting_from").alias("code"), F.col("col_number").alias("slot")).distinct()
    codes = read.select("code", F.lit(True).alias("_known")).distinct()
    return counts.join(read, ["code", "slot"], "left_anti").join(codes, "code", "left").select(
        "code", "slot", F.coalesce("_known", F.lit(False)).alias("code_mapped"), "n_lines", "n_filings")


def page_numbers() -> Column:
    return F.transform("pages", lambda p: p["numero"])


def has_account_page() -> Column:
    """True when the filing has a liabilities or an income-statement page."""
    return F.coalesce(F.exists(page_numbers(), lambda n: n.isin(*ACCOUNT_PAGES)),
                      F.lit(False))


def accounts_page_filter(filings: DataFrame) -> DataFrame:
    """Each filing's page numbers in order and whether it is kept for the accounts."""
    return filings.select(*FILING_KEY, page_numbers().alias("pages"),
                          has_account_page().alias("kept"))


def with_lines(filings: DataFrame, mapping: CodeMapping) -> DataFrame:
    """Add the helper columns every check and cell reads, so each is built once.

    ``_lines``: all lines with slot texts; ``_mapped_codes`` and
    ``_mapped_slots``: the code and slot amounts of the lines some cell is
    read from, so that each cell is a position lookup.
    """
    slots = _slots(mapping.n_slots)
    codes = F.array(*[F.lit(c) for c in mapping.line_codes])
    df = filings if "_lines" in filings.columns else filings.withColumn(
        "_lines", all_lines(mapping.n_slots))
    mapped = F.transform(
        F.filter("_lines", lambda ln: F.array_contains(codes, ln["code"])),
        lambda ln: F.struct(ln["code"].alias("code"),
                            F.array(*[slot_amount(ln[s]) for s in slots]).alias("slots")))
    df = df.withColumn("_mapped", mapped)
    return df.withColumns({"_mapped_codes": F.col("_mapped.code"),
                           "_mapped_slots": F.col("_mapped.slots")})


def has_duplicate_code() -> Column:
    """A line code that some cell is read from occurs twice in the filing."""
    codes = F.col("_mapped_codes")
    return F.size(codes) != F.size(F.array_distinct(codes))


def has_bad_amount(n_slots: int) -> Column:
    """Some slot on some line is present but not a plain decimal number."""
    def bad(ln):
        flags = [F.coalesce(~ln[s].rlike(PLAIN_NUMBER), F.lit(False)) for s in _slots(n_slots)]
        return reduce(lambda a, b: a | b, flags)
    return F.exists("_lines", bad)


def has_empty_page() -> Column:
    return F.exists("pages", lambda p: F.size(p["lines"]) == 0)


def reject_reason(mapping: CodeMapping) -> Column:
    """The first reason a filing cannot be used, or NULL (needs :func:`with_lines`).

    No company id, a closing date that is not yyyyMMdd, a page without lines,
    an amount that is not a number, a mapped line code given twice.
    """
    siren = identity_column("siren")
    return (F.when(siren.isNull(), "no_siren")
            .when(~is_valid_closing_date(identity_column("date_cloture_exercice")), "bad_date")
            .when(has_empty_page(), "empty_page")
            .when(has_bad_amount(mapping.n_slots), "bad_amount")
            .when(has_duplicate_code(), "duplicate_code"))


def cell_sql(mapping: CodeMapping) -> dict[str, str]:
    """One SQL expression per mapping key: the mapped slot as a number.

    Reads ``_cells``, the filing's map from line code to slot amounts (see
    :func:`with_cells`).  NULL when the filing has no line with that code;
    0 when the line lacks the slot.
    """
    out = {}
    for key, n, line in mapping.cells:
        code = line.replace("'", "''")
        out[key] = f"try_element_at(try_element_at(_cells, '{code}'), {int(n)})"
    return out


def with_cells(df: DataFrame, mapping: CodeMapping) -> DataFrame:
    """Add one column per mapping key with the cell's value (needs :func:`with_lines`).

    The filing's mapped lines become one map from line code to slot amounts,
    built once per filing; each cell is a lookup in it.  The map exists only
    for filings without a repeated mapped code, the others being rejected.
    """
    cells = cell_sql(mapping)
    mapped = df.withColumn("_cells", F.when(~has_duplicate_code(), F.map_from_arrays(
        F.col("_mapped_codes"), F.col("_mapped_slots"))))
    return mapped.selectExpr("*", *[f"{sql} AS {quoted(key)}" for key, sql in cells.items()])


def filing_cells(filings: DataFrame, mapping: CodeMapping) -> DataFrame:
    """One row per usable filing and mapping key with the cell's value.

    Usable: there is a line, no mapped line code occurs twice and no slot fails
    to read as a number.
    """
    prepared = with_lines(filings, mapping)
    usable = prepared.filter((F.size("_lines") > 0) & ~has_duplicate_code() & ~has_bad_amount(mapping.n_slots))
    usable = usable.withColumn("_cells", F.map_from_arrays(F.col("_mapped_codes"),
                                                          F.col("_mapped_slots")))
    pairs = ", ".join("named_struct('key', '" + key.replace("'", "''") + f"', 'value', {sql})"
                      for key, sql in cell_sql(mapping).items())
    return usable.selectExpr(*[quoted(c) for c in FILING_KEY], f"inline(array({pairs}))")


def net_result_filter(filings: DataFrame, column: str = "DI") -> DataFrame:
    """Drop filings whose net result is exactly 0; keep those without one.

    A missing net-result line is NULL and passes; a net-result line lacking
    its slot reads as 0 and is dropped.
    """
    return filings.filter(~F.col(column).eqNullSafe(F.lit(0.0)))


def mapping_join(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Long form: each line joined to the mapping keys read from it, with the slot value."""
    slots = [c for c in lines.columns if c.startswith("m") and c[1:].isdigit()]
    joined = lines.join(mapping.select("key", "col_number", "starting_from"),
                        F.col("code") == F.col("starting_from"))
    return joined.select(*FILING_KEY, "key",
                         F.try_element_at(F.array(*[F.col(s) for s in slots]),
                                          F.col("col_number")).alias("value"))


def filing_pivot(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Long cells back to one wide row per filing, one column per key."""
    return cells.groupBy(*FILING_KEY).pivot("key", keys).agg(F.max("value"))
