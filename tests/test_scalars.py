import math

from pyspark.sql import functions as F

from ledgerloom.functions import (
    calendar_year,
    fiscal_year,
    months_late,
    pad_siren,
    plain_number,
    ratio,
    round_half_even,
    slot_amount,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_pad_siren_pads_and_never_truncates(spark):
    got = one_column(spark, ["7", "1234567890", "000000007", None], pad_siren)
    assert got == ["000000007", "1234567890", "000000007", None]


def test_round_half_even_before_metrics(spark):
    got = one_column(spark, [500.0, 1500.0, 2500.0, -2500.0, -400.0],
                     lambda c: round_half_even(c / 1000), "double")
    assert got == [0.0, 2.0, 2.0, -2.0, 0.0]
    assert all(math.copysign(1, v) == 1 for v in got if v == 0)


def test_ratio_signs_infinity_and_null(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (1.0, 4.0)], "n double, d double")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got == [float("inf"), float("-inf"), None, 0.25]


def test_fiscal_and_calendar_year(spark):
    dates = ["20200630", "20200731", "2020-06-30", "20200230", None]
    assert one_column(spark, dates, fiscal_year) == ["2019", "2020", None, None, None]
    assert one_column(spark, dates, calendar_year) == ["2020", "2020", "2020", "2020", None]


def test_months_late(spark):
    df = spark.createDataFrame([("2024", "02", "20211231"), ("2024", "09", "2021-12-31"),
                                ("2024", "01", "20240131")], "y string, m string, d string")
    got = [r[0] for r in df.select(months_late("y", "m", "d")).collect()]
    assert got == [26, None, 0]


def test_slot_amounts(spark):
    texts = ["12", "-3.5", "12,5", "1e3", "", None, "+7"]
    assert one_column(spark, texts, plain_number) == [12.0, -3.5, None, None, None, None, 7.0]
    assert one_column(spark, texts, slot_amount) == [12.0, -3.5, None, None, None, 0.0, 7.0]


def test_rounding_and_ratio_match_python_on_random_values(spark):
    import random

    rng = random.Random(11)
    values = [rng.choice([rng.uniform(-1e7, 1e7), rng.randint(-40, 40) * 500.0, 0.0, -0.0])
              for _ in range(300)]
    pairs = [(a, rng.choice([0.0, b])) for a, b in zip(values, reversed(values))]
    df = spark.createDataFrame(pairs, "n double, d double")
    rows = df.select("n", "d", round_half_even(F.col("n") / 1000).alias("r"),
                     ratio("n", "d").alias("q")).collect()
    for r in rows:
        assert r["r"] == float(round(r["n"] / 1000))
        if r["d"] != 0:
            assert r["q"] == r["n"] / r["d"]
        elif r["n"] > 0:
            assert r["q"] == float("inf")
        elif r["n"] < 0:
            assert r["q"] == float("-inf")
        else:
            assert r["q"] is None
