-- uses: final_results
SELECT primary_strategy_scenario, count(*) AS total_earners
FROM final_results GROUP BY primary_strategy_scenario
ORDER BY total_earners DESC, primary_strategy_scenario
