SELECT file_name, line_no, received_at,
    CASE WHEN earner_uuid IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE earner_uuid END AS earner_uuid,
    period,
    CAST((year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC'))
         - (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) - 1 AS INTEGER) AS months_late
FROM earnings_uploads
WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
  AND (year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC'))
      - (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) - 1 >= 1
