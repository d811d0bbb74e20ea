"""Exact percent rank within groups, without putting a whole group in one task.

``percent_rank()`` over ``Window.partitionBy(group)`` sorts every group in a
single task, and a group (a year of the panel, say) can hold a large share
of all rows.  Here the rank is assembled from pieces of bounded size:

0. Write the input rows once to the shared folder; every step below reads
   that copy, so the plan that produced them runs once.
1. Collapse equal values: one row per (group, value) with its multiplicity.
2. Cut each group's distinct values into ``buckets`` value ranges at
   approximate quantiles (a bounded sketch per group).  The cut points are
   checkpointed, so every later step sees the same ones even if a stage is
   recomputed.
3. Count rows per (group, bucket) and turn that into the number of rows in
   earlier buckets: a window over at most ``buckets`` rows per group.
4. Within a (group, bucket), count rows with a smaller value: a window over
   about 1/``buckets`` of the group's distinct values.
5. rank = 1 + earlier buckets + smaller in bucket; attach to the rows by
   joining on (group, value).

Equal values always fall in the same bucket, so ties share a rank exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.workspace import fresh_dir


def group_percent_rank(df: DataFrame, group: str, value: str, out: str = "pct_rank",
                       buckets: int = 256) -> DataFrame:
    """Add ``out`` = (r - 1) / (n - 1), r = 1 + rows of the group with a smaller value.

    n is the group's row count; a group of one row gets 0.  Rows with a NULL
    value must be filtered out first.
    """
    spark = df.sparkSession
    rows_path = fresh_dir(spark, "rank_input")
    df.write.parquet(rows_path)
    df = spark.read.parquet(rows_path)
    distinct = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = (distinct.groupBy(group)
            .agg(F.percentile_approx(value, fractions, 10 * buckets).alias("_cuts"))
            .checkpoint(eager=True))
    placed = (distinct.join(cuts, group)
              .withColumn("_b", F.size(F.filter("_cuts", lambda b: b < F.col(value))))
              .drop("_cuts"))
    per_bucket = placed.groupBy(group, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(group).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = per_bucket.select(
        group, "_b",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bc").over(whole).alias("_n"))
    smaller = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = (placed.withColumn("_local", F.coalesce(F.sum("_c").over(smaller), F.lit(0)))
             .join(offsets, [group, "_b"])
             .select(group, value,
                     F.when(F.col("_n") <= 1, F.lit(0.0))
                     .otherwise((F.col("_offset") + F.col("_local"))
                                / (F.col("_n") - 1)).alias(out)))
    return df.join(ranks, [group, value])
