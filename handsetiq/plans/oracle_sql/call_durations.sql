WITH f AS (
  SELECT line, file_name, string_split(line, '|') AS f FROM cdr_log
), rec AS (
  SELECT CASE f[3] WHEN 'A1CALL' THEN 'call' ELSE 'sms' END AS record_kind,
    f[2] AS day, 1 AS terminal_type, f[6] AS send, f[7] AS receive, f[12] AS start_time, f[13] AS end_time
  FROM f WHERE len(f) >= 13 AND f[3] IN ('A1CALL', 'A1SMS')
), dur AS (
  SELECT day, send, receive, start_time,
    (CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
  THEN CAST(substr(end_time,1,2) AS INT) * 3600 + CAST(substr(end_time,3,2) AS INT) * 60 + CAST(substr(end_time,5,2) AS INT) END) - (CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
  THEN CAST(substr(start_time,1,2) AS INT) * 3600 + CAST(substr(start_time,3,2) AS INT) * 60 + CAST(substr(start_time,5,2) AS INT) END) AS d
  FROM rec WHERE record_kind = 'call'
), durations AS (
  SELECT day, send, receive, start_time, CAST(CASE WHEN d < 0 THEN d + 86400 ELSE d END AS INTEGER) AS duration_s FROM dur
)
SELECT * FROM durations
