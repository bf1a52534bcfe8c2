-- uses: final_results
SELECT earner_uuid, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, promotional_incentives, net_income_defense_position, iva_reference_base,
    iva_consistency_check, imss_status_defense_position
FROM final_results WHERE primary_strategy_scenario = 'SCENARIO_1_IVA_CLEAN_SAMPLE'
ORDER BY vehicle_category NULLS FIRST, net_income_defense_position DESC NULLS LAST, earner_uuid NULLS FIRST
