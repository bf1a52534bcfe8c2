-- uses: final_results_all_periods
WITH m AS (
    SELECT earner_uuid, CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) AS idx,
        bool_or(imss_status_defense_position = 'MANDATORY_FULL_IMSS') AS insured
    FROM final_results_all_periods WHERE earner_uuid IS NOT NULL GROUP BY earner_uuid, period
), numbered AS (
    SELECT earner_uuid, idx, idx - row_number() OVER (PARTITION BY earner_uuid ORDER BY idx) AS run FROM m WHERE insured
), runs AS (
    SELECT earner_uuid, count(*) AS n, min(idx) AS a, max(idx) AS b FROM numbered GROUP BY earner_uuid, run
), best AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY earner_uuid ORDER BY n DESC, b DESC) = 1
)
SELECT earner_uuid, CAST(COALESCE(n, 0) AS INTEGER) AS longest_streak,
    CASE WHEN n > 0 THEN printf('%04d-%02d', (a - 1) // 12, (a - 1) % 12 + 1) END AS streak_start,
    CASE WHEN n > 0 THEN printf('%04d-%02d', (b - 1) // 12, (b - 1) % 12 + 1) END AS streak_end
FROM (SELECT DISTINCT earner_uuid FROM m) LEFT JOIN best USING (earner_uuid)
