WITH f AS (
  SELECT line, file_name, string_split(line, '|') AS f FROM cdr_log
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE len(f) < 13) AS malformed,
  count(*) FILTER (WHERE len(f) >= 13 AND f[3] = 'A1CALL') AS calls,
  count(*) FILTER (WHERE len(f) >= 13 AND f[3] = 'A1SMS') AS sms
FROM f GROUP BY file_name
