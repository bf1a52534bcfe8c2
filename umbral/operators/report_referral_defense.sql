-- uses: final_results
SELECT earner_uuid, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, net_income_conservative_position, net_income_defense_position,
    imss_status_conservative_position, imss_status_defense_position
FROM final_results WHERE referral_defense_flag = 'REFERRAL_DEFENSE_CASE'
ORDER BY vehicle_category NULLS FIRST, referral_bonuses DESC NULLS LAST, earner_uuid NULLS FIRST
