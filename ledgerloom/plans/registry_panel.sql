-- Registry panel, one row per (SIREN, year), stated in DuckDB SQL over the
-- staged_filings table: best filing per company and closing date (type, then
-- reason, then earliest delivery, then filing id), amounts in thousands rounded
-- half to even and missing ones 0, highest sales per calendar year of closing
-- (ties to the earliest closing date), then the 56 metrics in catalogue order.
WITH keyed AS (
  SELECT lpad(siren, CAST(greatest(length(siren), 9) AS INTEGER), '0') AS padded,
         CASE code_type_bilan WHEN 'C' THEN 1 WHEN 'K' THEN 2 WHEN 'S' THEN 3
                              WHEN 'B' THEN 4 WHEN 'A' THEN 5 END AS t_rank,
         CASE code_motif WHEN '00' THEN 1 WHEN '01' THEN 2 WHEN '1A' THEN 3
                         WHEN '06' THEN 4 END AS m_rank,
         *
  FROM staged_filings
  WHERE siren IS NOT NULL AND date_cloture_exercice IS NOT NULL),
closings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY padded, date_cloture_exercice
                                 ORDER BY t_rank NULLS LAST, m_rank NULLS LAST,
                                          delivery_year, delivery_month, filing_id) AS rn
    FROM keyed)
  WHERE rn = 1),
scaled AS (
  SELECT padded, denomination, code_greffe, num_depot, date_depot, date_cloture_exercice, duree_exercice,
         CASE WHEN t_rank IS NOT NULL THEN code_type_bilan END AS code_type_bilan,
         CASE WHEN m_rank IS NOT NULL THEN code_motif END AS code_motif,
         coalesce(round_even(c_1a / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "1A",
         coalesce(round_even(c_aa / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AA",
         coalesce(round_even(c_ab / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AB",
         coalesce(round_even(c_ac / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AC",
         coalesce(round_even(c_af / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AF",
         coalesce(round_even(c_ag / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AG",
         coalesce(round_even(c_ah / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AH",
         coalesce(round_even(c_ai / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AI",
         coalesce(round_even(c_aj / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AJ",
         coalesce(round_even(c_ak / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AK",
         coalesce(round_even(c_al / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AL",
         coalesce(round_even(c_am / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AM",
         coalesce(round_even(c_an / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AN",
         coalesce(round_even(c_ao / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AO",
         coalesce(round_even(c_ap / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AP",
         coalesce(round_even(c_aq / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AQ",
         coalesce(round_even(c_ar / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AR",
         coalesce(round_even(c_as / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AS",
         coalesce(round_even(c_at / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AT",
         coalesce(round_even(c_au / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AU",
         coalesce(round_even(c_av / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AV",
         coalesce(round_even(c_aw / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AW",
         coalesce(round_even(c_ax / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AX",
         coalesce(round_even(c_ay / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "AY",
         coalesce(round_even(c_bb / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BB",
         coalesce(round_even(c_bc / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BC",
         coalesce(round_even(c_bd / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BD",
         coalesce(round_even(c_be / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BE",
         coalesce(round_even(c_bf / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BF",
         coalesce(round_even(c_bg / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BG",
         coalesce(round_even(c_bh / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BH",
         coalesce(round_even(c_bi / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BI",
         coalesce(round_even(c_bl / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BL",
         coalesce(round_even(c_bm / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BM",
         coalesce(round_even(c_bn / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BN",
         coalesce(round_even(c_bo / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BO",
         coalesce(round_even(c_bp / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BP",
         coalesce(round_even(c_bq / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BQ",
         coalesce(round_even(c_br / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BR",
         coalesce(round_even(c_bs / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BS",
         coalesce(round_even(c_bt / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BT",
         coalesce(round_even(c_bu / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BU",
         coalesce(round_even(c_bv / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BV",
         coalesce(round_even(c_bw / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BW",
         coalesce(round_even(c_bx / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BX",
         coalesce(round_even(c_by / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BY",
         coalesce(round_even(c_bz / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "BZ",
         coalesce(round_even(c_ca / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CA",
         coalesce(round_even(c_cb / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CB",
         coalesce(round_even(c_cc / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CC",
         coalesce(round_even(c_cd / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CD",
         coalesce(round_even(c_ce / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CE",
         coalesce(round_even(c_cf / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CF",
         coalesce(round_even(c_cg / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CG",
         coalesce(round_even(c_ch / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CH",
         coalesce(round_even(c_ci / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CI",
         coalesce(round_even(c_cm / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CM",
         coalesce(round_even(c_cn / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CN",
         coalesce(round_even(c_co / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CO",
         coalesce(round_even(c_cq / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CQ",
         coalesce(round_even(c_cs / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CS",
         coalesce(round_even(c_ct / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CT",
         coalesce(round_even(c_cu / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CU",
         coalesce(round_even(c_cv / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CV",
         coalesce(round_even(c_cw / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CW",
         coalesce(round_even(c_cx / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "CX",
         coalesce(round_even(c_di / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DI",
         coalesce(round_even(c_dl / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DL",
         coalesce(round_even(c_do / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DO",
         coalesce(round_even(c_dr / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DR",
         coalesce(round_even(c_ds / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DS",
         coalesce(round_even(c_dt / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DT",
         coalesce(round_even(c_du / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DU",
         coalesce(round_even(c_dv / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DV",
         coalesce(round_even(c_dw / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DW",
         coalesce(round_even(c_dx / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DX",
         coalesce(round_even(c_dy / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DY",
         coalesce(round_even(c_dz / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "DZ",
         coalesce(round_even(c_ea / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "EA",
         coalesce(round_even(c_eb / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "EB",
         coalesce(round_even(c_ed / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "ED",
         coalesce(round_even(c_ee / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "EE",
         coalesce(round_even(c_fl / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FL",
         coalesce(round_even(c_fm / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FM",
         coalesce(round_even(c_fn / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FN",
         coalesce(round_even(c_fo / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FO",
         coalesce(round_even(c_fp / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FP",
         coalesce(round_even(c_fq / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FQ",
         coalesce(round_even(c_fr / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FR",
         coalesce(round_even(c_fs / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FS",
         coalesce(round_even(c_ft / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FT",
         coalesce(round_even(c_fu / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FU",
         coalesce(round_even(c_fv / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FV",
         coalesce(round_even(c_fw / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FW",
         coalesce(round_even(c_fx / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FX",
         coalesce(round_even(c_fy / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FY",
         coalesce(round_even(c_fz / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "FZ",
         coalesce(round_even(c_ga / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "GA",
         coalesce(round_even(c_gb / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "GB",
         coalesce(round_even(c_gc / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "GC",
         coalesce(round_even(c_gd / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "GD",
         coalesce(round_even(c_ge / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "GE",
         coalesce(round_even(c_gf / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "GF",
         coalesce(round_even(c_hj / 1000, 0) + 0::DOUBLE, 0::DOUBLE) AS "HJ",
         substr(date_cloture_exercice, 1, 4) AS year
  FROM closings),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY padded, year
                                 ORDER BY "FL" DESC, date_cloture_exercice) AS rn
    FROM scaled)
  WHERE rn = 1),
metrics AS (
  SELECT *,
         "FL" AS "C_IS_Sales",
         "FR" AS "IS_Produits_dExplotation",
         "GF" AS "IS_Charges_dExplotation",
         ("FR" - "GF") AS "IS_Resultat_dExplotation",
         ("FM" + "FN") AS "IS_Increase_Finished_Inventory",
         ((("FS" + "FT") + "FU") + "FV") AS "IS_Costs_Purchases",
         "FW" AS "IS_Costs_External_Services",
         (("FY" + "FZ") + "HJ") AS "IS_Costs_Personnal",
         ("FX" - "FO") AS "IS_Costs_Taxes",
         ("GE" - "FQ") AS "IS_Costs_Other",
         ((((- "FP") + "GB") + "GC") + "GD") AS "IS_Increase_Provisions",
         ((("GA" + "GB") + "GC") + "GD") AS "IS_Costs_D_A",
         ((("IS_Resultat_dExplotation" - "HJ") - "FM") - "FN") AS "C_IS_EBIT",
         ("C_IS_EBIT" + "IS_Costs_D_A") AS "C_IS_EBITDA",
         ("C_IS_Sales" - "C_IS_EBITDA") AS "C_IS_Cash_Costs",
         ("CO" - "1A") AS "BS_Actif",
         "EE" AS "BS_Passif",
         ("BS_Actif" - "BS_Passif") AS "Check_Actf_Passif",
         ("CH" - "CI") AS "BS_Accrued_Expenses",
         "EB" AS "BS_Accrued_Revenue",
         ((((((((("AJ" - "AK") + "AL") - "AM") + "AF") - "AG") + "AB") - "AC") + "CX") - "CQ") AS "BS_Assets_Intangible",
         ((((((((((("AT" - "AU") + "AX") - "AY") + "AP") - "AQ") + "AV") - "AW") + "AR") - "AS") + "AN") - "AO") AS "BS_Assets_PPE",
         (((((((("BH" - "BI") + "CF") - "CG") + "BF") - "BG") + "CD") - "CE") + "AA") AS "BS_Cash",
         ("CW" - "CM") AS "BS_Cash_Other",
         (((("EA" + "DT") + "DU") + "DV") + "DS") AS "BS_Debt",
         ("DO" + "DL") AS "BS_Equity",
         "CN" AS "BS_Actif_Ecart",
         "ED" AS "BS_Passif_Ecart",
         ("AH" - "AI") AS "BS_Goodwill",
         ((((((("CU" - "CV") + "BD") - "BE") + "BB") - "BC") + "CS") - "CT") AS "BS_Minority",
         ("DW" + "DX") AS "BS_Payables",
         ("DY" + "DZ") AS "BS_Payables_Other",
         "DR" AS "BS_Provisions",
         ((((((("BZ" - "CA") + "BV") - "BW") + "CB") - "CC") + "BX") - "BY") AS "BS_Receivables",
         ((((((((("BN" - "BO") + "BP") - "BQ") + "BT") - "BU") + "BL") - "BM") + "BR") + "BS") AS "BS_Stocks",
         ((((((((("BS_Accrued_Expenses" + "BS_Assets_Intangible") + "BS_Assets_PPE") + "BS_Cash") + "BS_Cash_Other") + "BS_Actif_Ecart") + "BS_Goodwill") + "BS_Minority") + "BS_Receivables") + "BS_Stocks") AS "BS_Assets_Total",
         ("BS_Assets_Total" - "BS_Actif") AS "Check_Total_Assets",
         (((((("BS_Accrued_Revenue" + "BS_Debt") + "BS_Equity") + "BS_Passif_Ecart") + "BS_Payables") + "BS_Payables_Other") + "BS_Provisions") AS "BS_L_E_Total",
         ("BS_L_E_Total" - "BS_Passif") AS "Check_Total_L_E",
         (("BS_Assets_Intangible" + "BS_Assets_PPE") + "BS_Minority") AS "C_BS_Net_Fixed_Assets",
         ((((("BS_Receivables" + "BS_Stocks") + "BS_Accrued_Expenses") - "BS_Accrued_Revenue") - "BS_Payables") - "BS_Payables_Other") AS "C_BS_Working_Capital",
         (("BS_Debt" - "BS_Cash") - "BS_Cash_Other") AS "C_BS_Net_Debt",
         (((("BS_Equity" - "BS_Goodwill") + "BS_Passif_Ecart") - "BS_Actif_Ecart") + "BS_Provisions") AS "C_BS_Equity_Adj",
         ("C_BS_Net_Fixed_Assets" + "C_BS_Working_Capital") AS "BS_Capital_Employed",
         round_even("C_IS_Cash_Costs" * 4 / 52, 0) + 0::DOUBLE AS "BS_Minimum_Cash",
         ("BS_Capital_Employed" + "BS_Minimum_Cash") AS "C_BS_Capital_Employed_Adj",
         (("BS_Receivables" + "BS_Stocks") - "BS_Payables") AS "BS_Working_Capital_Op",
         ((((("AT" + "AX") + "AP") + "AV") + "AR") + "AN") AS "C_BS_PPE_Gross",
         CASE WHEN "C_IS_Sales" != 0 THEN "C_IS_EBITDA" / "C_IS_Sales" WHEN "C_IS_EBITDA" > 0 THEN 'infinity'::DOUBLE WHEN "C_IS_EBITDA" < 0 THEN '-infinity'::DOUBLE END AS "C_IS_EBITDA_Margin",
         CASE WHEN "C_IS_Sales" != 0 THEN "C_IS_EBIT" / "C_IS_Sales" WHEN "C_IS_EBIT" > 0 THEN 'infinity'::DOUBLE WHEN "C_IS_EBIT" < 0 THEN '-infinity'::DOUBLE END AS "C_IS_EBIT_Margin",
         "C_IS_EBIT" * 0.72::DOUBLE AS "C_IS_NOPAT",
         CASE WHEN "C_BS_Capital_Employed_Adj" != 0 THEN "C_IS_NOPAT" / "C_BS_Capital_Employed_Adj" WHEN "C_IS_NOPAT" > 0 THEN 'infinity'::DOUBLE WHEN "C_IS_NOPAT" < 0 THEN '-infinity'::DOUBLE END AS "C_BS_Adj_ROCE",
         CASE WHEN "C_IS_Sales" != 0 THEN "C_IS_NOPAT" / "C_IS_Sales" WHEN "C_IS_NOPAT" > 0 THEN 'infinity'::DOUBLE WHEN "C_IS_NOPAT" < 0 THEN '-infinity'::DOUBLE END AS "C_IS_NOPAT_Margin",
         CASE WHEN "C_BS_Capital_Employed_Adj" != 0 THEN "C_IS_Sales" / "C_BS_Capital_Employed_Adj" WHEN "C_IS_Sales" > 0 THEN 'infinity'::DOUBLE WHEN "C_IS_Sales" < 0 THEN '-infinity'::DOUBLE END AS "C_BS_Sales_to_CE",
         CASE WHEN "C_BS_Net_Debt" != 0 THEN "C_IS_EBITDA" / "C_BS_Net_Debt" WHEN "C_IS_EBITDA" > 0 THEN 'infinity'::DOUBLE WHEN "C_IS_EBITDA" < 0 THEN '-infinity'::DOUBLE END AS "C_BS_Leverage",
         CASE WHEN "C_IS_Sales" != 0 THEN "IS_Costs_Personnal" / "C_IS_Sales" WHEN "IS_Costs_Personnal" > 0 THEN 'infinity'::DOUBLE WHEN "IS_Costs_Personnal" < 0 THEN '-infinity'::DOUBLE END AS "C_IS_Personnel_to_Sales"
  FROM best)
SELECT padded AS SIREN, denomination, code_greffe, num_depot, date_depot, date_cloture_exercice, duree_exercice, code_type_bilan, code_motif,
       "1A" AS "_1A",
       "AA" AS "_AA",
       "AB" AS "_AB",
       "AC" AS "_AC",
       "AF" AS "_AF",
       "AG" AS "_AG",
       "AH" AS "_AH",
       "AI" AS "_AI",
       "AJ" AS "_AJ",
       "AK" AS "_AK",
       "AL" AS "_AL",
       "AM" AS "_AM",
       "AN" AS "_AN",
       "AO" AS "_AO",
       "AP" AS "_AP",
       "AQ" AS "_AQ",
       "AR" AS "_AR",
       "AS" AS "_AS",
       "AT" AS "_AT",
       "AU" AS "_AU",
       "AV" AS "_AV",
       "AW" AS "_AW",
       "AX" AS "_AX",
       "AY" AS "_AY",
       "BB" AS "_BB",
       "BC" AS "_BC",
       "BD" AS "_BD",
       "BE" AS "_BE",
       "BF" AS "_BF",
       "BG" AS "_BG",
       "BH" AS "_BH",
       "BI" AS "_BI",
       "BL" AS "_BL",
       "BM" AS "_BM",
       "BN" AS "_BN",
       "BO" AS "_BO",
       "BP" AS "_BP",
       "BQ" AS "_BQ",
       "BR" AS "_BR",
       "BS" AS "_BS",
       "BT" AS "_BT",
       "BU" AS "_BU",
       "BV" AS "_BV",
       "BW" AS "_BW",
       "BX" AS "_BX",
       "BY" AS "_BY",
       "BZ" AS "_BZ",
       "CA" AS "_CA",
       "CB" AS "_CB",
       "CC" AS "_CC",
       "CD" AS "_CD",
       "CE" AS "_CE",
       "CF" AS "_CF",
       "CG" AS "_CG",
       "CH" AS "_CH",
       "CI" AS "_CI",
       "CM" AS "_CM",
       "CN" AS "_CN",
       "CO" AS "_CO",
       "CQ" AS "_CQ",
       "CS" AS "_CS",
       "CT" AS "_CT",
       "CU" AS "_CU",
       "CV" AS "_CV",
       "CW" AS "_CW",
       "CX" AS "_CX",
       "DI" AS "_DI",
       "DL" AS "_DL",
       "DO" AS "_DO",
       "DR" AS "_DR",
       "DS" AS "_DS",
       "DT" AS "_DT",
       "DU" AS "_DU",
       "DV" AS "_DV",
       "DW" AS "_DW",
       "DX" AS "_DX",
       "DY" AS "_DY",
       "DZ" AS "_DZ",
       "EA" AS "_EA",
       "EB" AS "_EB",
       "ED" AS "_ED",
       "EE" AS "_EE",
       "FL" AS "_FL",
       "FM" AS "_FM",
       "FN" AS "_FN",
       "FO" AS "_FO",
       "FP" AS "_FP",
       "FQ" AS "_FQ",
       "FR" AS "_FR",
       "FS" AS "_FS",
       "FT" AS "_FT",
       "FU" AS "_FU",
       "FV" AS "_FV",
       "FW" AS "_FW",
       "FX" AS "_FX",
       "FY" AS "_FY",
       "FZ" AS "_FZ",
       "GA" AS "_GA",
       "GB" AS "_GB",
       "GC" AS "_GC",
       "GD" AS "_GD",
       "GE" AS "_GE",
       "GF" AS "_GF",
       "HJ" AS "_HJ",
       "C_IS_Sales",
       "IS_Produits_dExplotation",
       "IS_Charges_dExplotation",
       "IS_Resultat_dExplotation",
       "IS_Increase_Finished_Inventory",
       "IS_Costs_Purchases",
       "IS_Costs_External_Services",
       "IS_Costs_Personnal",
       "IS_Costs_Taxes",
       "IS_Costs_Other",
       "IS_Increase_Provisions",
       "IS_Costs_D_A",
       "C_IS_EBIT",
       "C_IS_EBITDA",
       "C_IS_Cash_Costs",
       "BS_Actif",
       "BS_Passif",
       "Check_Actf_Passif",
       "BS_Accrued_Expenses",
       "BS_Accrued_Revenue",
       "BS_Assets_Intangible",
       "BS_Assets_PPE",
       "BS_Cash",
       "BS_Cash_Other",
       "BS_Debt",
       "BS_Equity",
       "BS_Actif_Ecart",
       "BS_Passif_Ecart",
       "BS_Goodwill",
       "BS_Minority",
       "BS_Payables",
       "BS_Payables_Other",
       "BS_Provisions",
       "BS_Receivables",
       "BS_Stocks",
       "BS_Assets_Total",
       "Check_Total_Assets",
       "BS_L_E_Total",
       "Check_Total_L_E",
       "C_BS_Net_Fixed_Assets",
       "C_BS_Working_Capital",
       "C_BS_Net_Debt",
       "C_BS_Equity_Adj",
       "BS_Capital_Employed",
       "BS_Minimum_Cash",
       "C_BS_Capital_Employed_Adj",
       "BS_Working_Capital_Op",
       "C_BS_PPE_Gross",
       "C_IS_EBITDA_Margin",
       "C_IS_EBIT_Margin",
       "C_IS_NOPAT",
       "C_BS_Adj_ROCE",
       "C_IS_NOPAT_Margin",
       "C_BS_Sales_to_CE",
       "C_BS_Leverage",
       "C_IS_Personnel_to_Sales",
       year, 'registry' AS source
FROM metrics
