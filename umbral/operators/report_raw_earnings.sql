SELECT earner_uuid, vehicle_category, gross_monthly_income, service_income, tips_amount,
    referral_bonuses, promotional_incentives, cash_collections_adjustment, iva_withheld
FROM earnings_core ORDER BY earner_uuid NULLS FIRST
