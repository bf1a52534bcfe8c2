SELECT file_name, line_no, received_at,
    CAST(list_concat(CASE WHEN NOT (gross_monthly_income IS NULL OR gross_monthly_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(gross_monthly_income), '-?[0-9]+(\.[0-9]+)?')) THEN ['gross_monthly_income'] ELSE [] END, CASE WHEN NOT (service_income IS NULL OR service_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(service_income), '-?[0-9]+(\.[0-9]+)?')) THEN ['service_income'] ELSE [] END, CASE WHEN NOT (tips_amount IS NULL OR tips_amount IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(tips_amount), '-?[0-9]+(\.[0-9]+)?')) THEN ['tips_amount'] ELSE [] END, CASE WHEN NOT (referral_bonuses IS NULL OR referral_bonuses IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(referral_bonuses), '-?[0-9]+(\.[0-9]+)?')) THEN ['referral_bonuses'] ELSE [] END, CASE WHEN NOT (promotional_incentives IS NULL OR promotional_incentives IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(promotional_incentives), '-?[0-9]+(\.[0-9]+)?')) THEN ['promotional_incentives'] ELSE [] END, CASE WHEN NOT (cash_collections_adjustment IS NULL OR cash_collections_adjustment IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(cash_collections_adjustment), '-?[0-9]+(\.[0-9]+)?')) THEN ['cash_collections_adjustment'] ELSE [] END, CASE WHEN NOT (iva_withheld IS NULL OR iva_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(iva_withheld), '-?[0-9]+(\.[0-9]+)?')) THEN ['iva_withheld'] ELSE [] END, CASE WHEN NOT (isr_withheld IS NULL OR isr_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(isr_withheld), '-?[0-9]+(\.[0-9]+)?')) THEN ['isr_withheld'] ELSE [] END) AS VARCHAR[]) AS invalid_columns,
    COALESCE(CASE WHEN NOT (gross_monthly_income IS NULL OR gross_monthly_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(gross_monthly_income), '-?[0-9]+(\.[0-9]+)?')) THEN gross_monthly_income END, CASE WHEN NOT (service_income IS NULL OR service_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(service_income), '-?[0-9]+(\.[0-9]+)?')) THEN service_income END, CASE WHEN NOT (tips_amount IS NULL OR tips_amount IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(tips_amount), '-?[0-9]+(\.[0-9]+)?')) THEN tips_amount END, CASE WHEN NOT (referral_bonuses IS NULL OR referral_bonuses IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(referral_bonuses), '-?[0-9]+(\.[0-9]+)?')) THEN referral_bonuses END, CASE WHEN NOT (promotional_incentives IS NULL OR promotional_incentives IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(promotional_incentives), '-?[0-9]+(\.[0-9]+)?')) THEN promotional_incentives END, CASE WHEN NOT (cash_collections_adjustment IS NULL OR cash_collections_adjustment IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(cash_collections_adjustment), '-?[0-9]+(\.[0-9]+)?')) THEN cash_collections_adjustment END, CASE WHEN NOT (iva_withheld IS NULL OR iva_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(iva_withheld), '-?[0-9]+(\.[0-9]+)?')) THEN iva_withheld END, CASE WHEN NOT (isr_withheld IS NULL OR isr_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(isr_withheld), '-?[0-9]+(\.[0-9]+)?')) THEN isr_withheld END) AS first_invalid_value
FROM earnings_uploads
WHERE NOT ((gross_monthly_income IS NULL OR gross_monthly_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(gross_monthly_income), '-?[0-9]+(\.[0-9]+)?'))
    AND (service_income IS NULL OR service_income IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(service_income), '-?[0-9]+(\.[0-9]+)?'))
    AND (tips_amount IS NULL OR tips_amount IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(tips_amount), '-?[0-9]+(\.[0-9]+)?'))
    AND (referral_bonuses IS NULL OR referral_bonuses IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(referral_bonuses), '-?[0-9]+(\.[0-9]+)?'))
    AND (promotional_incentives IS NULL OR promotional_incentives IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(promotional_incentives), '-?[0-9]+(\.[0-9]+)?'))
    AND (cash_collections_adjustment IS NULL OR cash_collections_adjustment IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(cash_collections_adjustment), '-?[0-9]+(\.[0-9]+)?'))
    AND (iva_withheld IS NULL OR iva_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(iva_withheld), '-?[0-9]+(\.[0-9]+)?'))
    AND (isr_withheld IS NULL OR isr_withheld IN ('', 'NA', 'N/A', 'NULL', 'NaN') OR regexp_full_match(trim(isr_withheld), '-?[0-9]+(\.[0-9]+)?')))
