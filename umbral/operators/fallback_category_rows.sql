SELECT vehicle_category, count(*) AS total_rows, count(DISTINCT earner_uuid) AS distinct_earners,
    CAST(length(vehicle_category) AS INTEGER) AS char_length
FROM earnings_core WHERE vehicle_category IS NULL OR vehicle_category NOT IN ('A', 'B', 'C')
GROUP BY vehicle_category
