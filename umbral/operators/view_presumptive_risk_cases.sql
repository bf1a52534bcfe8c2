-- uses: final_results
SELECT earner_uuid, period, vehicle_category, gross_monthly_income, net_income_defense_position,
    net_income_presumptive_4_smgv, imss_status_defense_position, imss_status_presumptive_4_smgv,
    presumptive_risk_flag
FROM final_results WHERE presumptive_risk_flag = 'PRESUMPTIVE_OVERCLASSIFICATION_RISK'
