-- uses: final_results
SELECT imss_status_defense_position, count(*) AS total_earners
FROM final_results GROUP BY imss_status_defense_position
