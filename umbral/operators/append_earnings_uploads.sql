-- uses: load_earnings_uploads
SELECT * FROM earnings_core
UNION ALL
SELECT * FROM load_earnings_uploads
