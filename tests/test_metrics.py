import pytest

from ledgerloom.operators.metrics import METRIC_NAMES, financial_metrics, formula_codes

# A worked filing made up for the test, amounts in thousands; every other code is 0.
WORKED = dict(FL=1000, FR=1050, GF=900, FM=10, FN=5, HJ=15, GA=40, GB=5, FY=200, FZ=80,
              FW=150, FS=300, AT=500, AU=200, AH=50, CF=120, BX=210, BY=10, BR=80, BS=5,
              CO=960, DL=345, DU=250, DX=100, DY=50, EE=745, DI=90)
WORKED["1A"] = 215

EXPECTED = {
    "IS_Resultat_dExplotation": 150, "IS_Costs_Personnal": 295, "IS_Costs_D_A": 45,
    "C_IS_EBIT": 120, "C_IS_EBITDA": 165, "C_IS_Cash_Costs": 835, "BS_Actif": 745,
    "BS_Passif": 745, "BS_L_E_Total": 745, "BS_Stocks": 85, "BS_Assets_Total": 755,
    "Check_Total_Assets": 10, "Check_Actf_Passif": 0, "Check_Total_L_E": 0,
    "C_BS_Working_Capital": 135, "C_BS_Net_Debt": 130, "C_BS_Equity_Adj": 295,
    "BS_Capital_Employed": 435, "BS_Minimum_Cash": 64, "C_BS_Capital_Employed_Adj": 499,
    "C_IS_EBITDA_Margin": 0.165, "C_IS_NOPAT": 86.4, "C_BS_Adj_ROCE": 0.173146,
    "C_BS_Sales_to_CE": 2.004008, "C_BS_Leverage": 1.269231,
}


def worked_row(spark, overrides=None):
    values = {c: float(WORKED.get(c, 0)) for c in formula_codes()}
    values.update(overrides or {})
    cols = sorted(values)
    return spark.createDataFrame([tuple(values[c] for c in cols)],
                                 ", ".join(f"`{c}` double" for c in cols))


def test_metric_catalogue_is_complete():
    assert len(METRIC_NAMES) == 56
    assert len(set(METRIC_NAMES)) == 56
    assert len(formula_codes()) == 103


def test_worked_filing(spark):
    row = financial_metrics(worked_row(spark)).first().asDict()
    for name, expected in EXPECTED.items():
        assert row[name] == pytest.approx(expected, abs=1e-6), name


def test_cash_other_subtracts_cm(spark):
    row = financial_metrics(worked_row(spark, {"CW": 7.0, "CM": 2.0})).first()
    assert row["BS_Cash_Other"] == 5.0


def test_absent_codes_read_as_zero(spark):
    df = spark.createDataFrame([(100.0, 80.0)], "FL double, GF double")
    row = financial_metrics(df).first()
    assert row["IS_Resultat_dExplotation"] == -80.0
    assert row["C_IS_EBITDA_Margin"] == -0.8
    assert "FR" not in financial_metrics(df).columns


def test_zero_denominators(spark):
    df = spark.createDataFrame([(0.0, 10.0, 0.0)], "FL double, FR double, GF double")
    row = financial_metrics(df).first()
    assert row["C_IS_EBITDA_Margin"] == float("inf")
    zero = financial_metrics(spark.createDataFrame([(0.0,)], "FL double")).first()
    assert zero["C_IS_EBITDA_Margin"] is None


def test_metric_groups_partition_the_catalogue(spark):
    from ledgerloom.operators import metrics as m

    groups = [m.INCOME_STATEMENT, m.BALANCE_SHEET, m.BALANCE_CHECKS, m.CAPITAL_STRUCTURE,
              m.PROFITABILITY_RATIOS]
    assert [len(g) for g in groups] == [15, 21, 3, 9, 8]
    assert sorted(sum(groups, [])) == sorted(METRIC_NAMES)
    row = m.capital_structure(worked_row(spark)).first().asDict()
    assert row["BS_Capital_Employed"] == 435 and "C_IS_EBITDA" not in row
    tax = m.profitability_ratios(worked_row(spark), tax_rate_pct=0).first()
    assert tax["C_IS_NOPAT"] == pytest.approx(120)
