-- uses: final_results
SELECT earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, promotional_incentives, net_income_defense_position, iva_reference_base,
    iva_consistency_check, imss_status_defense_position
FROM final_results WHERE primary_strategy_scenario = 'SCENARIO_1_IVA_CLEAN_SAMPLE'
