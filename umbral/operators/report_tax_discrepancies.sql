-- uses: final_results
SELECT earner_uuid, vehicle_category, net_income_defense_position, iva_reference_base, iva_consistency_check
FROM final_results WHERE iva_consistency_check = 'DISCREPANCY_ALERT'
ORDER BY earner_uuid NULLS FIRST
