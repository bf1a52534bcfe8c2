-- uses: final_results_all_periods
SELECT period, vehicle_multiplier, iva_consistency_check, count(*) AS total_rows,
    count(*) FILTER (WHERE iva_withheld IS NULL) AS null_iva_rows,
    CAST(sum(iva_withheld) AS DECIMAL(28,2)) AS iva_withheld_total,
    CAST(sum(net_income_defense_position) AS DECIMAL(28,2)) AS net_defense_total
FROM final_results_all_periods GROUP BY period, vehicle_multiplier, iva_consistency_check
