-- uses: final_results
SELECT earner_uuid, gross_monthly_income, tips_amount, cash_collections_adjustment, income_without_tips
FROM final_results ORDER BY earner_uuid NULLS FIRST
