-- uses: final_results_all_periods
SELECT earner_uuid, period, net_income_defense_position,
    rank() OVER (ORDER BY net_income_defense_position DESC) AS income_rank,
    CAST(COALESCE(sum(net_income_defense_position) OVER (ORDER BY net_income_defense_position DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS DECIMAL(28,2)) AS income_above
FROM final_results_all_periods WHERE net_income_defense_position IS NOT NULL
