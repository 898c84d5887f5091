WITH f AS (
  SELECT file_name, line, string_split(line, '|') AS f FROM cdr_log
), d AS (
  SELECT file_name, line, f[2] AS day,
    CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN try_strptime(f[2], '%Y%m%d') END AS dd,
    CASE WHEN regexp_full_match(file_name, 'cdr_[0-9]{8}\.log') THEN try_strptime(substr(file_name, 5, 8), '%Y%m%d') END AS fd
  FROM f WHERE len(f) >= 2
)
SELECT file_name, line, day, CAST(date_diff('day', CAST(dd AS DATE), CAST(fd AS DATE)) AS INTEGER) AS days_late
FROM d WHERE dd IS NOT NULL AND fd IS NOT NULL AND fd > dd
