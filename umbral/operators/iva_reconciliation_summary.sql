-- uses: final_results
SELECT vehicle_multiplier, iva_consistency_check, count(*) AS total_rows,
    CAST(sum(iva_withheld) AS DECIMAL(28,2)) AS iva_withheld_total,
    CAST(sum(iva_reference_base) AS DECIMAL(28,2)) AS iva_reference_base_total,
    CAST(sum(net_income_defense_position) AS DECIMAL(28,2)) AS net_defense_total
FROM final_results GROUP BY vehicle_multiplier, iva_consistency_check
