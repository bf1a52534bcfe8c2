-- uses: final_results
SELECT earner_uuid, vehicle_category, income_excluding_referrals, vehicle_multiplier,
    net_income_defense_position
FROM final_results ORDER BY earner_uuid NULLS FIRST
