import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import group_percent_rank


def test_percent_rank_matches_window(spark):
    # Made-up ids and values: three groups, many ties, one group of one row
    # and a large group of equal values.
    rng = random.Random(7)
    rows = [(f"id{i}", rng.choice(["2019", "2020", "2021"]), float(rng.randint(-20, 20)) / 4)
            for i in range(3000)]
    rows += [("solo", "1999", 1.5)]
    rows += [(f"hot{i}", "2020", 0.0) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, g string, v double")
    got = {r["id"]: r["p"] for r in group_percent_rank(df, "g", "v", "p", buckets=16).collect()}
    w = Window.partitionBy("g").orderBy("v")
    want = {r["id"]: r["p"] for r in df.withColumn("p", F.percent_rank().over(w)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert got["solo"] == 0.0
