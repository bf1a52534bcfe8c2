SELECT period, column_name, total_rows, null_rows FROM (
    SELECT period, count(*) AS total_rows,
        count(*) FILTER (WHERE earner_uuid IS NULL) AS earner_uuid,
        count(*) FILTER (WHERE vehicle_category IS NULL) AS vehicle_category,
        count(*) FILTER (WHERE gross_monthly_income IS NULL) AS gross_monthly_income,
        count(*) FILTER (WHERE service_income IS NULL) AS service_income,
        count(*) FILTER (WHERE tips_amount IS NULL) AS tips_amount,
        count(*) FILTER (WHERE referral_bonuses IS NULL) AS referral_bonuses,
        count(*) FILTER (WHERE promotional_incentives IS NULL) AS promotional_incentives,
        count(*) FILTER (WHERE cash_collections_adjustment IS NULL) AS cash_collections_adjustment,
        count(*) FILTER (WHERE iva_withheld IS NULL) AS iva_withheld,
        count(*) FILTER (WHERE isr_withheld IS NULL) AS isr_withheld,
        count(*) FILTER (WHERE payout_date IS NULL) AS payout_date,
        count(*) FILTER (WHERE service_period_start IS NULL) AS service_period_start,
        count(*) FILTER (WHERE service_period_end IS NULL) AS service_period_end
    FROM earnings_core GROUP BY period
) UNPIVOT (null_rows FOR column_name IN (earner_uuid, vehicle_category, gross_monthly_income, service_income,
    tips_amount, referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld,
    isr_withheld, payout_date, service_period_start, service_period_end))
