-- uses: final_results
SELECT earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, income_including_referrals, income_excluding_referrals,
    net_income_conservative_position, net_income_defense_position, imss_status_conservative_position,
    imss_status_defense_position, referral_defense_flag
FROM final_results WHERE referral_defense_flag = 'REFERRAL_DEFENSE_CASE'
