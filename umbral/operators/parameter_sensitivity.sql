-- Outcome counts of period 2026-03 under every parameter set covering it.
WITH sets AS (
    SELECT * FROM threshold_parameters
    WHERE '2026-03' >= first_period AND (last_period IS NULL OR '2026-03' <= last_period)
), rows AS (
    SELECT s.param_set, s.is_official,
        CAST(ROUND(CAST(e.gross_monthly_income - COALESCE(e.tips_amount, 0) - COALESCE(e.cash_collections_adjustment, 0)
             - COALESCE(e.referral_bonuses, 0) AS DECIMAL(18,2)) * m.mult, 2) AS DECIMAL(18,2)) AS net_def,
        CAST(ROUND(CAST(e.gross_monthly_income - COALESCE(e.tips_amount, 0) - COALESCE(e.cash_collections_adjustment, 0)
             AS DECIMAL(18,2)) * m.mult, 2) AS DECIMAL(18,2)) AS net_con,
        CAST(ROUND(s.presumptive_base * m.mult, 2) AS DECIMAL(18,2)) AS net_pre,
        s.threshold_amount AS t, s.tax_discrepancy_tolerance AS tol, s.iva_reference_rate AS rate,
        e.iva_withheld AS iva,
        CASE WHEN COALESCE(e.referral_bonuses, 0) = 0 AND COALESCE(e.promotional_incentives, 0) = 0 THEN 1 ELSE 0 END AS clean
    FROM earnings_core e
    CROSS JOIN sets s
    CROSS JOIN LATERAL (SELECT CAST(CASE e.vehicle_category WHEN 'A' THEN s.category_a_multiplier
        WHEN 'B' THEN s.category_b_multiplier WHEN 'C' THEN s.category_c_multiplier
        ELSE s.fallback_multiplier END AS DECIMAL(7,4)) AS mult) m
    WHERE e.period = '2026-03'
), cls AS (
    SELECT *, net_def >= t AS f_def, net_con >= t AS f_con, net_pre >= t AS f_pre,
        ABS(net_def * rate - iva) > net_def * tol * rate AS alert
    FROM rows
), sc AS (
    SELECT *, CASE WHEN clean = 1 AND NOT COALESCE(alert, false) THEN 1
                   WHEN COALESCE(f_con, false) AND NOT COALESCE(f_def, false) THEN 2
                   WHEN COALESCE(f_pre, false) AND NOT COALESCE(f_def, false) THEN 3
                   ELSE 4 END AS scenario
    FROM cls
)
SELECT param_set, is_official, count(*) AS total_rows,
    count(*) FILTER (WHERE f_def) AS defense_full_rows,
    count(*) FILTER (WHERE f_con) AS conservative_full_rows,
    count(*) FILTER (WHERE f_pre) AS presumptive_full_rows,
    count(*) FILTER (WHERE alert) AS alert_rows,
    count(*) FILTER (WHERE scenario = 1) AS scenario_1_rows,
    count(*) FILTER (WHERE scenario = 2) AS scenario_2_rows,
    count(*) FILTER (WHERE scenario = 3) AS scenario_3_rows,
    count(*) FILTER (WHERE scenario = 4) AS standard_rows
FROM sc GROUP BY param_set, is_official
