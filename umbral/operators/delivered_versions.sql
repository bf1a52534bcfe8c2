-- uses: parsed_upload_lines
-- Of the applied lines of a key received at one time, the one with the greatest file name, then line number.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY earner_uuid, period, received_at ORDER BY file_name DESC, line_no DESC) AS rn
    FROM parsed_upload_lines
    WHERE loadable AND earner_uuid IS NOT NULL AND period IS NOT NULL
) WHERE rn = 1
