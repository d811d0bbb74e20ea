"""Choosing one row per key: filing priority, sales and source precedence.

Top-1 per key is written as a grouped ``min_by`` over a struct of the row,
ordered by a struct of sort keys.  Spark sorts by key on both
sides of the shuffle, but unlike a window it aggregates partially before it, so a key that
holds a large share of the rows (the placeholder company id, say) is
reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import rank_in
from ledgerloom.operators.amounts import quoted

# Filing type priority: complete, consolidated, simplified, bank, insurance.
TYPE_ORDER = ["C", "K", "S", "B", "A"]
# Filing reason priority: original, correction, and the two other reasons.
MOTIF_ORDER = ["00", "01", "1A", "06"]

# Rank given to unlisted values so that they sort after every listed one.
UNRANKED = 1 << 30


def first_per_key(df: DataFrame, keys: list[str], order: list[Column],
                  extra: dict[str, Column] | None = None,
                  carry: list[str] | None = None) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` struct.

    ``order`` must be a total order within a key for the result to be
    deterministic.  ``extra`` adds aggregate columns over the same groups.
    ``carry`` lists the columns kept from the winning row (default: all but
    the keys); columns used only for ordering need not be carried.
    """
    values = [c for c in (df.columns if carry is None else carry) if c not in keys]
    row = F.expr("struct(" + ", ".join(quoted(c) for c in values) + ")")
    picked = F.min_by(row, F.struct(*order)).alias("_row")
    aggs = [picked] + [e.alias(n) for n, e in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.selectExpr(*[quoted(k) for k in keys], "_row.*",
                          *[quoted(n) for n in (extra or {})])


def priority_ranks(df: DataFrame, type_col: str = "code_type_bilan",
                   motif_col: str = "code_motif",
                   type_order: list[str] | None = None,
                   motif_order: list[str] | None = None) -> DataFrame:
    """Rank filing type and reason; unlisted values get a NULL rank and are blanked."""
    type_order = TYPE_ORDER if type_order is None else type_order
    motif_order = MOTIF_ORDER if motif_order is None else motif_order
    df = df.withColumns({"type_rank": rank_in(type_col, type_order),
                         "motif_rank": rank_in(motif_col, motif_order)})
    return df.withColumns({
        type_col: F.when(F.col("type_rank").isNotNull(), F.col(type_col)),
        motif_col: F.when(F.col("motif_rank").isNotNull(), F.col(motif_col)),
    })


def filing_order() -> list[Column]:
    """Best filing first: type, then reason, then earliest delivery, then id."""
    return [F.coalesce("type_rank", F.lit(UNRANKED)),
            F.coalesce("motif_rank", F.lit(UNRANKED)),
            F.col("delivery_year"), F.col("delivery_month"), F.col("filing_id")]


def best_filing_per_close(df: DataFrame, count_candidates: bool = False) -> DataFrame:
    """One filing per (SIREN, date_cloture_exercice), chosen by :func:`filing_order`.

    Expects the columns added by :func:`priority_ranks`.
    """
    extra = {"n_candidates": F.count(F.lit(1))} if count_candidates else None
    return first_per_key(df, ["SIREN", "date_cloture_exercice"], filing_order(), extra)


def redelivery_dedup(staged: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Drop the delivery and lineage columns, then identical rows.

    A filing delivered again byte for byte becomes one row.  The panel jobs
    do not need this step: the per-close choice already keeps one of the
    copies, and it needs the delivery columns this drops.
    """
    drop = ["filing_id", "archive_path", "member", "delivery_year", "delivery_month"] \
        if drop is None else drop
    return staged.drop(*drop).dropDuplicates()


def legacy_distinct(legacy: DataFrame) -> DataFrame:
    """Remove identical legacy rows."""
    return legacy.dropDuplicates()
