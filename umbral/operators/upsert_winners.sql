-- uses: parsed_upload_lines
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY earner_uuid, period
        ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM parsed_upload_lines
    WHERE loadable AND earner_uuid IS NOT NULL AND period IS NOT NULL
) WHERE rn = 1
