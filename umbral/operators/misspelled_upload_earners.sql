WITH loaded AS (
    SELECT DISTINCT earner_uuid, lower(replace(regexp_extract(earner_uuid, '([0-9a-fA-F]-*){32}'), '-', '')) AS digits
    FROM earnings_core WHERE earner_uuid IS NOT NULL
), delivered AS (
    SELECT earner_uuid, count(*) AS line_rows, lower(replace(regexp_extract(earner_uuid, '([0-9a-fA-F]-*){32}'), '-', '')) AS digits
    FROM earnings_uploads WHERE earner_uuid IS NOT NULL GROUP BY earner_uuid
)
SELECT d.earner_uuid AS upload_earner_uuid, l.earner_uuid AS loaded_earner_uuid, d.line_rows
FROM delivered d JOIN loaded l ON d.digits = l.digits AND d.digits <> ''
WHERE d.earner_uuid NOT IN (SELECT earner_uuid FROM loaded)
