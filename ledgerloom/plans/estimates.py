"""Estimate sales from the balance sheet, for filings that come without an income statement.

The logarithm of sales grows about linearly with that of the balance sheet's
size, so a line is fitted through all filings that have both.  Companies are
dealt into :data:`FOLDS` groups, and each group gets a line that its own
filings took no part in: what a company sold never moves its estimates.

Fitting takes five sums for each group, in decimals, so they are exact and don't depend
on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import is_finite, pad_siren
from ledgerloom.workspace import fresh_dir

FOLDS = 16

_EXACT = "decimal(16,8)"


def sales_estimates(filings: DataFrame, balance_codes: list[str]) -> DataFrame:
    """(``filing_id``, ``sales``, ``estimated_sales``) in euros for each row of ``filings``.

    The size is the sum of the absolute amounts of ``balance_codes``.  Without
    any, the estimate is NULL.  A NULL company id counts as one company.
    Where all other companies have one size, or there are none with sales,
    sales are taken to grow in proportion to size.
    """
    spark, path = filings.sparkSession, fresh_dir(filings.sparkSession, "balance_sizes")
    size = sum((F.coalesce(F.nanvl(F.abs(c), F.lit(0.0)), F.lit(0.0)) for c in balance_codes), F.lit(0.0))
    company = F.coalesce(pad_siren("siren"), F.lit("none"))
    # Written once, since fitting and estimating both read it and opening archives is dear.
    sized = filings.select("filing_id", F.pmod(F.xxhash64(company), F.lit(FOLDS)).alias("fold"), F.col("FL").alias("sales"),
                           size.alias("size"))
    sized.withColumn("x", F.when((F.col("size") > 0) & is_finite("size"), F.ln("size"))).drop("size").write.parquet(path)
    rows = spark.read.parquet(path)

    known = rows.where(F.col("x").isNotNull() & (F.col("sales") > 0) & is_finite("sales")).select(
        "fold", F.col("x").cast(_EXACT).alias("x"), F.ln("sales").cast(_EXACT).alias("y"))
    sums = {"n": F.count("x"), "sx": F.sum("x"), "sy": F.sum("y"),
            "sxx": F.sum((F.col("x") * F.col("x")).cast(_EXACT)), "sxy": F.sum((F.col("x") * F.col("y")).cast(_EXACT))}
    own = known.groupBy("fold").agg(*(s.alias(name) for name, s in sums.items()))
    every = own.agg(*(F.sum(name).alias(f"all_{name}") for name in sums))
    folds = spark.range(FOLDS).withColumnRenamed("id", "fold").join(own, "fold", "left").join(F.broadcast(every))
    rest = folds.select("fold", *((F.coalesce(f"all_{name}", F.lit(0)) - F.coalesce(name, F.lit(0))).cast("double").alias(name)
                                  for name in sums))
    n, sx, sy, sxx, sxy = (F.col(name) for name in sums)
    spread = n * sxx - sx * sx
    lines = rest.withColumn("slope", F.when(spread > 1e-6 * n * n, (n * sxy - sx * sy) / spread).otherwise(1.0)).select(
        "fold", "slope", F.when(n > 0, (sy - F.col("slope") * sx) / n).otherwise(0.0).alias("start"))
    return rows.join(F.broadcast(lines), "fold").select(
        "filing_id", "sales", F.exp(F.col("start") + F.col("slope") * F.col("x")).alias("estimated_sales"))
