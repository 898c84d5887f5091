WITH f AS (
  SELECT line, file_name, string_split(line, '|') AS f FROM cdr_log
), rec AS (
  SELECT CASE f[3] WHEN 'A1CALL' THEN 'call' ELSE 'sms' END AS record_kind,
    f[2] AS day, 1 AS terminal_type, f[6] AS send, f[7] AS receive, f[12] AS start_time, f[13] AS end_time
  FROM f WHERE len(f) >= 13 AND f[3] IN ('A1CALL', 'A1SMS')
)
SELECT DISTINCT CAST(('0x' || substr(md5(send), 1, 15)) AS BIGINT) AS vertex_id, send FROM rec WHERE record_kind = 'call'
