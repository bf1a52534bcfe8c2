-- Delivered lines: validity flag and typed values.
SELECT file_name, line_no, received_at,
    ((gross_monthly_income IS NULL OR gross_monthly_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(gross_monthly_income), '-?[0-9]+(\.[0-9]+)?'))
    AND (service_income IS NULL OR service_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(service_income), '-?[0-9]+(\.[0-9]+)?'))
    AND (tips_amount IS NULL OR tips_amount IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(tips_amount), '-?[0-9]+(\.[0-9]+)?'))
    AND (referral_bonuses IS NULL OR referral_bonuses IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(referral_bonuses), '-?[0-9]+(\.[0-9]+)?'))
    AND (promotional_incentives IS NULL OR promotional_incentives IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(promotional_incentives), '-?[0-9]+(\.[0-9]+)?'))
    AND (cash_collections_adjustment IS NULL OR cash_collections_adjustment IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(cash_collections_adjustment), '-?[0-9]+(\.[0-9]+)?'))
    AND (iva_withheld IS NULL OR iva_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(iva_withheld), '-?[0-9]+(\.[0-9]+)?'))
    AND (isr_withheld IS NULL OR isr_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(isr_withheld), '-?[0-9]+(\.[0-9]+)?'))) AS loadable,
    CASE WHEN earner_uuid IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE earner_uuid END AS earner_uuid,
    CASE WHEN period IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE period END AS period,
    CASE WHEN vehicle_category IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE vehicle_category END AS vehicle_category,
    CASE WHEN gross_monthly_income IS NULL OR gross_monthly_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(gross_monthly_income) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS gross_monthly_income,
    CASE WHEN service_income IS NULL OR service_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(service_income) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS service_income,
    CASE WHEN tips_amount IS NULL OR tips_amount IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(tips_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS tips_amount,
    CASE WHEN referral_bonuses IS NULL OR referral_bonuses IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(referral_bonuses) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS referral_bonuses,
    CASE WHEN promotional_incentives IS NULL OR promotional_incentives IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(promotional_incentives) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS promotional_incentives,
    CASE WHEN cash_collections_adjustment IS NULL OR cash_collections_adjustment IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(cash_collections_adjustment) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS cash_collections_adjustment,
    CASE WHEN iva_withheld IS NULL OR iva_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(iva_withheld) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS iva_withheld,
    CASE WHEN isr_withheld IS NULL OR isr_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE CAST(ROUND(TRY_CAST(trim(isr_withheld) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS isr_withheld,
    CASE WHEN payout_date IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE payout_date END AS payout_date,
    CASE WHEN service_period_start IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE service_period_start END AS service_period_start,
    CASE WHEN service_period_end IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE service_period_end END AS service_period_end
FROM (SELECT * FROM earnings_uploads)
