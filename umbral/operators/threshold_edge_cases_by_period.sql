-- uses: final_results_all_periods
SELECT period, rank, earner_uuid, vehicle_category, net_income_defense_position,
    imss_status_defense_position, distance_to_threshold
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY distance_to_threshold NULLS LAST,
        earner_uuid NULLS FIRST, vehicle_category NULLS FIRST, net_income_defense_position NULLS FIRST) AS INTEGER) AS rank
    FROM (SELECT r.*, CAST(ROUND(ABS(r.net_income_defense_position - p.threshold_amount), 2) AS DECIMAL(18,2))
              AS distance_to_threshold
          FROM final_results_all_periods r JOIN threshold_parameters p USING (param_set))
) WHERE rank <= 10
