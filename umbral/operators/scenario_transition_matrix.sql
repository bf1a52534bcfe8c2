-- uses: final_results_all_periods
WITH m AS (
    SELECT earner_uuid, period,
        CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) AS idx,
        min(primary_strategy_scenario) AS scenario
    FROM final_results_all_periods WHERE earner_uuid IS NOT NULL GROUP BY earner_uuid, period
    HAVING count(*) = 1
)
SELECT a.period AS from_period, b.period AS to_period, a.scenario AS from_scenario, b.scenario AS to_scenario,
    count(*) AS earners
FROM m a JOIN m b ON a.earner_uuid = b.earner_uuid AND b.idx = a.idx + 1
GROUP BY a.period, b.period, a.scenario, b.scenario
