-- Legacy panel stated in DuckDB SQL over legacy_extract: headers
-- c_<code>_<label> whose code has no 1 and is not PC are amounts (missing ones
-- 0); rows with a year; per padded company id and year the highest sales,
-- ties by the amounts in name order, then the other columns; then the 56
-- metrics, a code the source lacks reading as 0.
WITH legacy_rows AS (
  SELECT lpad(CAST(siren AS VARCHAR), CAST(greatest(length(CAST(siren AS VARCHAR)), 9) AS INTEGER), '0')
             AS padded,
         CAST(annee_exercice AS VARCHAR) AS year,
         coalesce(c_ab_poste_ab, 0::DOUBLE) AS "AB",
         coalesce(c_ac_poste_ac, 0::DOUBLE) AS "AC",
         coalesce(c_af_poste_af, 0::DOUBLE) AS "AF",
         coalesce(c_ag_poste_ag, 0::DOUBLE) AS "AG",
         coalesce(c_ah_poste_ah, 0::DOUBLE) AS "AH",
         coalesce(c_ai_poste_ai, 0::DOUBLE) AS "AI",
         coalesce(c_aj_poste_aj, 0::DOUBLE) AS "AJ",
         coalesce(c_ak_poste_ak, 0::DOUBLE) AS "AK",
         coalesce(c_al_poste_al, 0::DOUBLE) AS "AL",
         coalesce(c_am_poste_am, 0::DOUBLE) AS "AM",
         coalesce(c_an_poste_an, 0::DOUBLE) AS "AN",
         coalesce(c_ao_poste_ao, 0::DOUBLE) AS "AO",
         coalesce(c_ap_poste_ap, 0::DOUBLE) AS "AP",
         coalesce(c_aq_poste_aq, 0::DOUBLE) AS "AQ",
         coalesce(c_ar_poste_ar, 0::DOUBLE) AS "AR",
         coalesce(c_as_poste_as, 0::DOUBLE) AS "AS",
         coalesce(c_at_poste_at, 0::DOUBLE) AS "AT",
         coalesce(c_au_poste_au, 0::DOUBLE) AS "AU",
         coalesce(c_av_poste_av, 0::DOUBLE) AS "AV",
         coalesce(c_aw_poste_aw, 0::DOUBLE) AS "AW",
         coalesce(c_ax_poste_ax, 0::DOUBLE) AS "AX",
         coalesce(c_ay_poste_ay, 0::DOUBLE) AS "AY",
         coalesce(c_bb_poste_bb, 0::DOUBLE) AS "BB",
         coalesce(c_bc_poste_bc, 0::DOUBLE) AS "BC",
         coalesce(c_bd_poste_bd, 0::DOUBLE) AS "BD",
         coalesce(c_be_poste_be, 0::DOUBLE) AS "BE",
         coalesce(c_bf_poste_bf, 0::DOUBLE) AS "BF",
         coalesce(c_bg_poste_bg, 0::DOUBLE) AS "BG",
         coalesce(c_bh_poste_bh, 0::DOUBLE) AS "BH",
         coalesce(c_bi_poste_bi, 0::DOUBLE) AS "BI",
         coalesce(c_bl_poste_bl, 0::DOUBLE) AS "BL",
         coalesce(c_bm_poste_bm, 0::DOUBLE) AS "BM",
         coalesce(c_bn_poste_bn, 0::DOUBLE) AS "BN",
         coalesce(c_bo_poste_bo, 0::DOUBLE) AS "BO",
         coalesce(c_bp_poste_bp, 0::DOUBLE) AS "BP",
         coalesce(c_bq_poste_bq, 0::DOUBLE) AS "BQ",
         coalesce(c_br_poste_br, 0::DOUBLE) AS "BR",
         coalesce(c_bs_poste_bs, 0::DOUBLE) AS "BS",
         coalesce(c_bt_poste_bt, 0::DOUBLE) AS "BT",
         coalesce(c_bu_poste_bu, 0::DOUBLE) AS "BU",
         coalesce(c_bv_poste_bv, 0::DOUBLE) AS "BV",
         coalesce(c_bw_poste_bw, 0::DOUBLE) AS "BW",
         coalesce(c_bx_poste_bx, 0::DOUBLE) AS "BX",
         coalesce(c_by_poste_by, 0::DOUBLE) AS "BY",
         coalesce(c_bz_poste_bz, 0::DOUBLE) AS "BZ",
         coalesce(c_ca_poste_ca, 0::DOUBLE) AS "CA",
         coalesce(c_cb_poste_cb, 0::DOUBLE) AS "CB",
         coalesce(c_cc_poste_cc, 0::DOUBLE) AS "CC",
         coalesce(c_cd_poste_cd, 0::DOUBLE) AS "CD",
         coalesce(c_ce_poste_ce, 0::DOUBLE) AS "CE",
         coalesce(c_cf_poste_cf, 0::DOUBLE) AS "CF",
         coalesce(c_cg_poste_cg, 0::DOUBLE) AS "CG",
         coalesce(c_ch_poste_ch, 0::DOUBLE) AS "CH",
         coalesce(c_ci_poste_ci, 0::DOUBLE) AS "CI",
         coalesce(c_cm_poste_cm, 0::DOUBLE) AS "CM",
         coalesce(c_co_total_actif_brut, 0::DOUBLE) AS "CO",
         coalesce(c_cs_poste_cs, 0::DOUBLE) AS "CS",
         coalesce(c_ct_poste_ct, 0::DOUBLE) AS "CT",
         coalesce(c_cu_poste_cu, 0::DOUBLE) AS "CU",
         coalesce(c_cv_poste_cv, 0::DOUBLE) AS "CV",
         coalesce(c_cw_poste_cw, 0::DOUBLE) AS "CW",
         coalesce(c_di_resultat_de_l_exercice, 0::DOUBLE) AS "DI",
         coalesce(c_dl_capitaux_propres, 0::DOUBLE) AS "DL",
         coalesce(c_do_autres_fonds_propres, 0::DOUBLE) AS "DO",
         coalesce(c_dr_provisions_pour_risques_et_charges, 0::DOUBLE) AS "DR",
         coalesce(c_ds_poste_ds, 0::DOUBLE) AS "DS",
         coalesce(c_dt_poste_dt, 0::DOUBLE) AS "DT",
         coalesce(c_du_poste_du, 0::DOUBLE) AS "DU",
         coalesce(c_dv_poste_dv, 0::DOUBLE) AS "DV",
         coalesce(c_dw_poste_dw, 0::DOUBLE) AS "DW",
         coalesce(c_dx_poste_dx, 0::DOUBLE) AS "DX",
         coalesce(c_dy_poste_dy, 0::DOUBLE) AS "DY",
         coalesce(c_dz_poste_dz, 0::DOUBLE) AS "DZ",
         coalesce(c_ea_poste_ea, 0::DOUBLE) AS "EA",
         coalesce(c_eb_poste_eb, 0::DOUBLE) AS "EB",
         coalesce(c_ee_total_passif, 0::DOUBLE) AS "EE",
         coalesce(c_fl_chiffre_d_affaires_net, 0::DOUBLE) AS "FL",
         coalesce(c_fm_poste_fm, 0::DOUBLE) AS "FM",
         coalesce(c_fn_poste_fn, 0::DOUBLE) AS "FN",
         coalesce(c_fo_poste_fo, 0::DOUBLE) AS "FO",
         coalesce(c_fp_poste_fp, 0::DOUBLE) AS "FP",
         coalesce(c_fq_poste_fq, 0::DOUBLE) AS "FQ",
         coalesce(c_fr_produits_d_exploitation, 0::DOUBLE) AS "FR",
         coalesce(c_fs_poste_fs, 0::DOUBLE) AS "FS",
         coalesce(c_ft_poste_ft, 0::DOUBLE) AS "FT",
         coalesce(c_fu_poste_fu, 0::DOUBLE) AS "FU",
         coalesce(c_fv_poste_fv, 0::DOUBLE) AS "FV",
         coalesce(c_fw_autres_achats_et_charges_externes, 0::DOUBLE) AS "FW",
         coalesce(c_fx_poste_fx, 0::DOUBLE) AS "FX",
         coalesce(c_fy_salaires_et_traitements, 0::DOUBLE) AS "FY",
         coalesce(c_fz_charges_sociales, 0::DOUBLE) AS "FZ",
         coalesce(c_ga_dotations_aux_amortissements, 0::DOUBLE) AS "GA",
         coalesce(c_gb_poste_gb, 0::DOUBLE) AS "GB",
         coalesce(c_gc_poste_gc, 0::DOUBLE) AS "GC",
         coalesce(c_gd_poste_gd, 0::DOUBLE) AS "GD",
         coalesce(c_gf_charges_d_exploitation, 0::DOUBLE) AS "GF",
         c_1a_total_amortissements,
         code_postal,
         denomination_sociale
  FROM legacy_extract WHERE annee_exercice IS NOT NULL),
legacy_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY padded, year
      ORDER BY "FL" DESC, "AB", "AC", "AF", "AG", "AH", "AI", "AJ", "AK", "AL", "AM", "AN", "AO", "AP", "AQ", "AR", "AS", "AT", "AU", "AV", "AW", "AX", "AY", "BB", "BC", "BD", "BE", "BF", "BG", "BH", "BI", "BL", "BM", "BN", "BO", "BP", "BQ", "BR", "BS", "BT", "BU", "BV", "BW", "BX", "BY", "BZ", "CA", "CB", "CC", "CD", "CE", "CF", "CG", "CH", "CI", "CM", "CO", "CS", "CT", "CU", "CV", "CW", "DI", "DL", "DO", "DR", "DS", "DT", "DU", "DV", "DW", "DX", "DY", "DZ", "EA", "EB", "EE", "FL", "FM", "FN", "FO", "FP", "FQ", "FR", "FS", "FT", "FU", "FV", "FW", "FX", "FY", "FZ", "GA", "GB", "GC", "GD", "GF", c_1a_total_amortissements NULLS FIRST, code_postal NULLS FIRST, denomination_sociale NULLS FIRST) AS rn
    FROM legacy_rows)
  WHERE rn = 1),
legacy AS (
  SELECT *,
         0::DOUBLE AS "1A",
         0::DOUBLE AS "AA",
         0::DOUBLE AS "CN",
         0::DOUBLE AS "CQ",
         0::DOUBLE AS "CX",
         0::DOUBLE AS "ED",
         0::DOUBLE AS "GE",
         0::DOUBLE AS "HJ",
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
  FROM legacy_best)
SELECT padded AS SIREN, "AB" AS "_AB", "AC" AS "_AC", "AF" AS "_AF", "AG" AS "_AG", "AH" AS "_AH", "AI" AS "_AI", "AJ" AS "_AJ", "AK" AS "_AK", "AL" AS "_AL", "AM" AS "_AM", "AN" AS "_AN", "AO" AS "_AO", "AP" AS "_AP", "AQ" AS "_AQ", "AR" AS "_AR", "AS" AS "_AS", "AT" AS "_AT", "AU" AS "_AU", "AV" AS "_AV", "AW" AS "_AW", "AX" AS "_AX", "AY" AS "_AY", "BB" AS "_BB", "BC" AS "_BC", "BD" AS "_BD", "BE" AS "_BE", "BF" AS "_BF", "BG" AS "_BG", "BH" AS "_BH", "BI" AS "_BI", "BL" AS "_BL", "BM" AS "_BM", "BN" AS "_BN", "BO" AS "_BO", "BP" AS "_BP", "BQ" AS "_BQ", "BR" AS "_BR", "BS" AS "_BS", "BT" AS "_BT", "BU" AS "_BU", "BV" AS "_BV", "BW" AS "_BW", "BX" AS "_BX", "BY" AS "_BY", "BZ" AS "_BZ", "CA" AS "_CA", "CB" AS "_CB", "CC" AS "_CC", "CD" AS "_CD", "CE" AS "_CE", "CF" AS "_CF", "CG" AS "_CG", "CH" AS "_CH", "CI" AS "_CI", "CM" AS "_CM", "CO" AS "_CO", "CS" AS "_CS", "CT" AS "_CT", "CU" AS "_CU", "CV" AS "_CV", "CW" AS "_CW", "DI" AS "_DI", "DL" AS "_DL", "DO" AS "_DO", "DR" AS "_DR", "DS" AS "_DS", "DT" AS "_DT", "DU" AS "_DU", "DV" AS "_DV", "DW" AS "_DW", "DX" AS "_DX", "DY" AS "_DY", "DZ" AS "_DZ", "EA" AS "_EA", "EB" AS "_EB", "EE" AS "_EE", "FL" AS "_FL", "FM" AS "_FM", "FN" AS "_FN", "FO" AS "_FO", "FP" AS "_FP", "FQ" AS "_FQ", "FR" AS "_FR", "FS" AS "_FS", "FT" AS "_FT", "FU" AS "_FU", "FV" AS "_FV", "FW" AS "_FW", "FX" AS "_FX", "FY" AS "_FY", "FZ" AS "_FZ", "GA" AS "_GA", "GB" AS "_GB", "GC" AS "_GC", "GD" AS "_GD", "GF" AS "_GF",
       "C_IS_Sales", "IS_Produits_dExplotation", "IS_Charges_dExplotation", "IS_Resultat_dExplotation", "IS_Increase_Finished_Inventory", "IS_Costs_Purchases", "IS_Costs_External_Services", "IS_Costs_Personnal", "IS_Costs_Taxes", "IS_Costs_Other", "IS_Increase_Provisions", "IS_Costs_D_A", "C_IS_EBIT", "C_IS_EBITDA", "C_IS_Cash_Costs", "BS_Actif", "BS_Passif", "Check_Actf_Passif", "BS_Accrued_Expenses", "BS_Accrued_Revenue", "BS_Assets_Intangible", "BS_Assets_PPE", "BS_Cash", "BS_Cash_Other", "BS_Debt", "BS_Equity", "BS_Actif_Ecart", "BS_Passif_Ecart", "BS_Goodwill", "BS_Minority", "BS_Payables", "BS_Payables_Other", "BS_Provisions", "BS_Receivables", "BS_Stocks", "BS_Assets_Total", "Check_Total_Assets", "BS_L_E_Total", "Check_Total_L_E", "C_BS_Net_Fixed_Assets", "C_BS_Working_Capital", "C_BS_Net_Debt", "C_BS_Equity_Adj", "BS_Capital_Employed", "BS_Minimum_Cash", "C_BS_Capital_Employed_Adj", "BS_Working_Capital_Op", "C_BS_PPE_Gross", "C_IS_EBITDA_Margin", "C_IS_EBIT_Margin", "C_IS_NOPAT", "C_BS_Adj_ROCE", "C_IS_NOPAT_Margin", "C_BS_Sales_to_CE", "C_BS_Leverage", "C_IS_Personnel_to_Sales", year, 'legacy' AS source,
       c_1a_total_amortissements, code_postal, denomination_sociale
FROM legacy
