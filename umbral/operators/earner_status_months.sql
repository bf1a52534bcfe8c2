-- uses: final_results_all_periods
SELECT earner_uuid, count(DISTINCT period) AS months, count(*) AS total_rows,
    count(*) FILTER (WHERE imss_status_defense_position = 'MANDATORY_FULL_IMSS') AS full_rows,
    min(period) AS first_period, max(period) AS last_period,
    CAST(sum(net_income_defense_position) AS DECIMAL(28,2)) AS net_defense_total
FROM final_results_all_periods WHERE earner_uuid IS NOT NULL GROUP BY earner_uuid
