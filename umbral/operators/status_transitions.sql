-- uses: final_results_all_periods
WITH m AS (
    SELECT earner_uuid, period,
        CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) AS idx,
        CASE WHEN bool_or(imss_status_defense_position = 'MANDATORY_FULL_IMSS')
             THEN 'MANDATORY_FULL_IMSS' ELSE 'INDEPENDENT_RT_ONLY' END AS status
    FROM final_results_all_periods WHERE earner_uuid IS NOT NULL GROUP BY earner_uuid, period
)
SELECT a.earner_uuid, a.period AS from_period, b.period AS to_period, a.status AS from_status, b.status AS to_status
FROM m a JOIN m b ON a.earner_uuid = b.earner_uuid AND b.idx = a.idx + 1
WHERE a.status <> b.status
