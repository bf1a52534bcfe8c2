-- uses: final_results_all_periods
SELECT period, vehicle_multiplier, primary_strategy_scenario, count(*) AS total_rows,
    CAST(sum(referral_bonuses) AS DECIMAL(28,2)) AS referral_bonuses_total
FROM final_results_all_periods GROUP BY period, vehicle_multiplier, primary_strategy_scenario
