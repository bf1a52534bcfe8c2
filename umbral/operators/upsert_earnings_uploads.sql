-- uses: upsert_winners
SELECT e.* FROM earnings_core e
WHERE NOT EXISTS (SELECT 1 FROM upsert_winners w WHERE w.earner_uuid = e.earner_uuid AND w.period = e.period)
UNION ALL
SELECT earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld, isr_withheld,
    payout_date, service_period_start, service_period_end
FROM upsert_winners
