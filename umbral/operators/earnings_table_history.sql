-- uses: delivered_versions
SELECT e.*, CAST(NULL AS TIMESTAMPTZ) AS valid_from, v.first_received AS valid_to
FROM earnings_core e
LEFT JOIN (SELECT earner_uuid, period, min(received_at) AS first_received FROM delivered_versions GROUP BY ALL) v
    ON v.earner_uuid = e.earner_uuid AND v.period = e.period
UNION ALL
SELECT earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld, isr_withheld,
    payout_date, service_period_start, service_period_end,
    received_at, lead(received_at) OVER (PARTITION BY earner_uuid, period ORDER BY received_at)
FROM delivered_versions
