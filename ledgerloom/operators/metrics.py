"""The 56 financial metrics of a company-year, as column arithmetic.

Formulas are held as data.  Each sum is written in the order the terms are
added, because floating-point addition is not associative and that order
fixes the result.  Two-character operands are form cell codes; longer ones
are earlier metrics.  A code column that the frame lacks reads as 0 without
being added to the output.

Some formulas look unusual but are the established definitions of this
panel and are kept on purpose: BS_Stocks adds BS, BS_Cash_Other subtracts
CM, GB/GC/GD count both as provisions and as depreciation, C_BS_Leverage is
EBITDA over net debt, and NOPAT taxes losses too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.amounts import quoted

# Output name, formula; in output column order.  Sums read left to right.
SUM_METRICS: list[tuple[str, str]] = [
    # income statement
    ("C_IS_Sales", "FL"),
    ("IS_Produits_dExplotation", "FR"),
    ("IS_Charges_dExplotation", "GF"),
    ("IS_Resultat_dExplotation", "FR - GF"),
    ("IS_Increase_Finished_Inventory", "FM + FN"),
    ("IS_Costs_Purchases", "FS + FT + FU + FV"),
    ("IS_Costs_External_Services", "FW"),
    ("IS_Costs_Personnal", "FY + FZ + HJ"),
    ("IS_Costs_Taxes", "FX - FO"),
    ("IS_Costs_Other", "GE - FQ"),
    ("IS_Increase_Provisions", "-FP + GB + GC + GD"),
    ("IS_Costs_D_A", "GA + GB + GC + GD"),
    ("C_IS_EBIT", "IS_Resultat_dExplotation - HJ - FM - FN"),
    ("C_IS_EBITDA", "C_IS_EBIT + IS_Costs_D_A"),
    ("C_IS_Cash_Costs", "C_IS_Sales - C_IS_EBITDA"),
    # balance sheet and its checks
    ("BS_Actif", "CO - 1A"),
    ("BS_Passif", "EE"),
    ("Check_Actf_Passif", "BS_Actif - BS_Passif"),
    ("BS_Accrued_Expenses", "CH - CI"),
    ("BS_Accrued_Revenue", "EB"),
    ("BS_Assets_Intangible", "AJ - AK + AL - AM + AF - AG + AB - AC + CX - CQ"),
    ("BS_Assets_PPE", "AT - AU + AX - AY + AP - AQ + AV - AW + AR - AS + AN - AO"),
    ("BS_Cash", "BH - BI + CF - CG + BF - BG + CD - CE + AA"),
    ("BS_Cash_Other", "CW - CM"),
    ("BS_Debt", "EA + DT + DU + DV + DS"),
    ("BS_Equity", "DO + DL"),
    ("BS_Actif_Ecart", "CN"),
    ("BS_Passif_Ecart", "ED"),
    ("BS_Goodwill", "AH - AI"),
    ("BS_Minority", "CU - CV + BD - BE + BB - BC + CS - CT"),
    ("BS_Payables", "DW + DX"),
    ("BS_Payables_Other", "DY + DZ"),
    ("BS_Provisions", "DR"),
    ("BS_Receivables", "BZ - CA + BV - BW + CB - CC + BX - BY"),
    ("BS_Stocks", "BN - BO + BP - BQ + BT - BU + BL - BM + BR + BS"),
    ("BS_Assets_Total", "BS_Accrued_Expenses + BS_Assets_Intangible + BS_Assets_PPE + BS_Cash"
                        " + BS_Cash_Other + BS_Actif_Ecart + BS_Goodwill + BS_Minority"
                        " + BS_Receivables + BS_Stocks"),
    ("Check_Total_Assets", "BS_Assets_Total - BS_Actif"),
    ("BS_L_E_Total", "BS_Accrued_Revenue + BS_Debt + BS_Equity + BS_Passif_Ecart + BS_Payables"
                     " + BS_Payables_Other + BS_Provisions"),
    ("Check_Total_L_E", "BS_L_E_Total - BS_Passif"),
    # capital structure
    ("C_BS_Net_Fixed_Assets", "BS_Assets_Intangible + BS_Assets_PPE + BS_Minority"),
    ("C_BS_Working_Capital", "BS_Receivables + BS_Stocks + BS_Accrued_Expenses"
                             " - BS_Accrued_Revenue - BS_Payables - BS_Payables_Other"),
    ("C_BS_Net_Debt", "BS_Debt - BS_Cash - BS_Cash_Other"),
    ("C_BS_Equity_Adj", "BS_Equity - BS_Goodwill + BS_Passif_Ecart - BS_Actif_Ecart"
                        " + BS_Provisions"),
    ("BS_Capital_Employed", "C_BS_Net_Fixed_Assets + C_BS_Working_Capital"),
    ("BS_Minimum_Cash", None),  # four weeks of cash costs, rounded half to even
    ("C_BS_Capital_Employed_Adj", "BS_Capital_Employed + BS_Minimum_Cash"),
    ("BS_Working_Capital_Op", "BS_Receivables + BS_Stocks - BS_Payables"),
    ("C_BS_PPE_Gross", "AT + AX + AP + AV + AR + AN"),
]

# Ratios: output, numerator, denominator (C_IS_NOPAT is not a ratio).
RATIO_METRICS: list[tuple[str, str, str]] = [
    ("C_IS_EBITDA_Margin", "C_IS_EBITDA", "C_IS_Sales"),
    ("C_IS_EBIT_Margin", "C_IS_EBIT", "C_IS_Sales"),
    ("C_IS_NOPAT", "C_IS_EBIT", ""),
    ("C_BS_Adj_ROCE", "C_IS_NOPAT", "C_BS_Capital_Employed_Adj"),
    ("C_IS_NOPAT_Margin", "C_IS_NOPAT", "C_IS_Sales"),
    ("C_BS_Sales_to_CE", "C_IS_Sales", "C_BS_Capital_Employed_Adj"),
    ("C_BS_Leverage", "C_IS_EBITDA", "C_BS_Net_Debt"),
    ("C_IS_Personnel_to_Sales", "IS_Costs_Personnal", "C_IS_Sales"),
]

# Flat tax rate, in percent, applied to EBIT for NOPAT.
DEFAULT_TAX_RATE_PCT = 28

METRIC_NAMES: list[str] = [m for m, _ in SUM_METRICS] + [m for m, _, _ in RATIO_METRICS]
RATIO_NAMES: list[str] = [m for m, _, d in RATIO_METRICS if d]


def _terms(formula: str) -> list[tuple[str, str]]:
    """Split 'A - B + C' or '-A + B' into (sign, operand) pairs."""
    tokens = formula.split()
    out: list[tuple[str, str]] = []
    sign = "+"
    for tok in tokens:
        if tok in "+-":
            sign = tok
        elif tok.startswith("-"):
            out.append(("-", tok[1:]))
        else:
            out.append((sign, tok))
            sign = "+"
    return out


def formula_codes() -> list[str]:
    """Every two-character cell code that some formula reads."""
    names = set(METRIC_NAMES)
    codes: list[str] = []
    for _, formula in SUM_METRICS:
        for _, operand in _terms(formula or ""):
            if operand not in names and operand not in codes:
                codes.append(operand)
    return codes


def required_codes(metrics: list[str]) -> list[str]:
    """The cell codes the given metrics read, directly or through other metrics."""
    formulas = {m: f for m, f in SUM_METRICS}
    formulas["BS_Minimum_Cash"] = "C_IS_Cash_Costs"
    for m, n, d in RATIO_METRICS:
        formulas[m] = f"{n} + {d}" if d else n
    names = set(METRIC_NAMES)
    codes: set[str] = set()
    seen: set[str] = set()
    todo = list(metrics)
    while todo:
        m = todo.pop()
        if m in seen:
            continue
        seen.add(m)
        for _, operand in _terms(formulas[m]):
            if operand in names:
                todo.append(operand)
            else:
                codes.add(operand)
    return sorted(codes)


def _layers(tax_rate_pct: float) -> list[dict[str, object]]:
    """Group the metrics into dependency layers of (name -> formula spec)."""
    depth: dict[str, int] = {}
    specs: dict[str, tuple[str, object]] = {}
    names = set(METRIC_NAMES)

    def deps(ops: list[str]) -> int:
        return max([depth[o] + 1 for o in ops if o in names] or [0])

    for name, formula in SUM_METRICS:
        if formula is None:
            depth[name] = depth["C_IS_Cash_Costs"] + 1
            specs[name] = ("min_cash", "C_IS_Cash_Costs")
        else:
            terms = _terms(formula)
            depth[name] = deps([o for _, o in terms])
            specs[name] = ("sum", terms)
    for name, num, den in RATIO_METRICS:
        if den:
            depth[name] = deps([num, den])
            specs[name] = ("ratio", (num, den))
        else:
            depth[name] = deps([num])
            specs[name] = ("scale", (num, 1 - tax_rate_pct / 100))
    n_layers = max(depth.values()) + 1
    layers: list[dict[str, object]] = [dict() for _ in range(n_layers)]
    for name in METRIC_NAMES:
        layers[depth[name]][name] = specs[name]
    return layers


def financial_metrics(df: DataFrame, tax_rate_pct: float = DEFAULT_TAX_RATE_PCT,
                      code_columns: dict[str, str] | None = None) -> DataFrame:
    """Add the 56 metrics to a frame of zero-filled amounts.

    ``code_columns`` maps a cell code to the column holding it (default: the
    column named by the code itself).  A code with no column reads as 0.
    Ratios divide without raising: x/0 is +/-infinity by the sign of x and
    0/0 is NULL, as :func:`ledgerloom.functions.ratio` does.  BS_Minimum_Cash
    rounds half to even.  Each dependency layer is one projection.
    """
    code_columns = dict(code_columns or {})
    present = set(df.columns)
    metrics = set(METRIC_NAMES)

    def operand(name: str) -> str:
        if name in metrics:
            return quoted(name)
        column = code_columns.get(name, name)
        return quoted(column) if column in present else "0D"

    for layer in _layers(tax_rate_pct):
        exprs = []
        for name, (kind, arg) in layer.items():
            if kind == "sum":
                expr = ""
                for sign, op in arg:
                    term = operand(op)
                    if not expr:
                        expr = term if sign == "+" else f"(- {term})"
                    else:
                        expr = f"({expr} {sign} {term})"
            elif kind == "min_cash":
                expr = f"(rint({operand(arg)} * 4D / 52D) + 0D)"
            elif kind == "ratio":
                n, d = operand(arg[0]), operand(arg[1])
                expr = (f"CASE WHEN {d} != 0 THEN {n} / {d} "
                        f"WHEN {n} > 0 THEN CAST('Infinity' AS DOUBLE) "
                        f"WHEN {n} < 0 THEN CAST('-Infinity' AS DOUBLE) END")
            else:
                expr = f"({operand(arg[0])} * {float(arg[1])!r}D)"
            exprs.append(f"CAST({expr} AS DOUBLE) AS {quoted(name)}")
        df = df.selectExpr(*[quoted(c) for c in df.columns if c not in layer], *exprs)
    return df


# The metric groups, each a slice of the catalogue in output order.
INCOME_STATEMENT = METRIC_NAMES[:15]
BALANCE_CHECKS = ["Check_Actf_Passif", "Check_Total_Assets", "Check_Total_L_E"]
BALANCE_SHEET = [m for m in METRIC_NAMES[15:39] if m not in BALANCE_CHECKS]
CAPITAL_STRUCTURE = METRIC_NAMES[39:48]
PROFITABILITY_RATIOS = METRIC_NAMES[48:]


def _only(df: DataFrame, keep: list[str], **kwargs) -> DataFrame:
    """All metrics computed, then only ``keep`` added; Catalyst prunes the rest."""
    out = financial_metrics(df, **kwargs)
    return out.select(*df.columns, *[quoted(m) for m in keep if m not in df.columns])


def income_statement(df: DataFrame) -> DataFrame:
    """The 15 income-statement lines, through EBIT, EBITDA and cash costs."""
    return _only(df, INCOME_STATEMENT)


def balance_sheet(df: DataFrame) -> DataFrame:
    """The 21 balance-sheet groupings and totals."""
    return _only(df, BALANCE_SHEET)


def balance_checks(df: DataFrame) -> DataFrame:
    """The three reconciliation residuals, which should be near 0."""
    return _only(df, BALANCE_CHECKS)


def capital_structure(df: DataFrame) -> DataFrame:
    """Working capital, net debt, capital employed and the other 9 structure measures."""
    return _only(df, CAPITAL_STRUCTURE)


def profitability_ratios(df: DataFrame, tax_rate_pct: float = DEFAULT_TAX_RATE_PCT) -> DataFrame:
    """NOPAT and the 7 ratios."""
    return _only(df, PROFITABILITY_RATIOS, tax_rate_pct=tax_rate_pct)
