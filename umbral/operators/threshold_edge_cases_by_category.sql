-- uses: final_results
SELECT vehicle_multiplier, rank, earner_uuid, vehicle_category, net_income_defense_position,
    imss_status_defense_position, distance_to_threshold
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY vehicle_multiplier ORDER BY distance_to_threshold NULLS LAST,
        earner_uuid NULLS FIRST, vehicle_category NULLS FIRST, net_income_defense_position NULLS FIRST) AS INTEGER) AS rank
    FROM (SELECT *, CAST(ROUND(ABS(net_income_defense_position - CAST(9582.47 AS DECIMAL(18,2))), 2) AS DECIMAL(18,2))
              AS distance_to_threshold FROM final_results)
) WHERE rank <= 10
