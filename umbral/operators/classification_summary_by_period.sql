-- uses: final_results_all_periods
SELECT period, imss_status_defense_position, count(*) AS total_rows,
    count(DISTINCT earner_uuid) AS distinct_earners
FROM final_results_all_periods GROUP BY period, imss_status_defense_position
