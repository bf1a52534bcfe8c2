WITH v AS (
    SELECT earner_uuid, period, count(*) AS copies FROM earnings_core
    WHERE earner_uuid IS NOT NULL AND period IS NOT NULL
    GROUP BY earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount, referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld, isr_withheld, payout_date, service_period_start, service_period_end
)
SELECT earner_uuid, period, sum(copies)::BIGINT AS row_count, count(*) AS distinct_versions,
    (sum(copies) - count(*))::BIGINT AS exact_repeats
FROM v GROUP BY earner_uuid, period HAVING sum(copies) > 1
