-- uses: parsed_upload_lines
SELECT earner_uuid, period, vehicle_category, gross_monthly_income, service_income, tips_amount, referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld, isr_withheld, payout_date, service_period_start, service_period_end
FROM parsed_upload_lines WHERE loadable
