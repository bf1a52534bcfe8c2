-- uses: parsed_upload_lines
-- uses: late_upload_rows
SELECT u.file_name, min(u.received_at) AS first_received_at, count(*) AS line_rows,
    count(DISTINCT u.line_no) AS distinct_lines, count(*) - count(DISTINCT u.line_no) AS repeated_lines,
    count(DISTINCT CASE WHEN NOT p.loadable THEN u.line_no END) AS invalid_lines,
    count(DISTINCT CASE WHEN l.line_no IS NOT NULL THEN u.line_no END) AS late_lines,
    min(CASE WHEN regexp_full_match(u.period, '[0-9]{4}-(0[1-9]|1[0-2])') THEN u.period END) AS first_period,
    max(CASE WHEN regexp_full_match(u.period, '[0-9]{4}-(0[1-9]|1[0-2])') THEN u.period END) AS last_period
FROM earnings_uploads u
JOIN (SELECT DISTINCT file_name, line_no, loadable FROM parsed_upload_lines) p
  ON u.file_name = p.file_name AND u.line_no = p.line_no
LEFT JOIN (SELECT DISTINCT file_name, line_no FROM late_upload_rows) l
  ON u.file_name = l.file_name AND u.line_no = l.line_no
GROUP BY u.file_name
