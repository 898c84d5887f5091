WITH f AS (
  SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM cdr_log)
), r AS (
  SELECT f[6] AS number, f[2] AS day, f[3] AS kind, f[12] AS a, f[13] AS b
  FROM f WHERE len(f) >= 13 AND f[3] IN ('A1CALL', 'A1SMS')
    AND regexp_full_match(f[2], '[0-9]{8}') AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
), s AS (
  SELECT *, CASE WHEN kind = 'A1CALL' AND regexp_full_match(a, '([01][0-9]|2[0-3])([0-5][0-9]){2}') AND regexp_full_match(b, '([01][0-9]|2[0-3])([0-5][0-9]){2}') THEN
    (CAST(b[1:2] AS INTEGER) - CAST(a[1:2] AS INTEGER)) * 3600 + (CAST(b[3:4] AS INTEGER) - CAST(a[3:4] AS INTEGER)) * 60 + CAST(b[5:6] AS INTEGER) - CAST(a[5:6] AS INTEGER) END AS d
  FROM r
)
SELECT number, day[1:6] AS month, count(*) FILTER (kind = 'A1CALL') AS calls,
  CAST(coalesce(sum(CASE WHEN d < 0 THEN d + 86400 ELSE d END), 0) AS BIGINT) AS call_duration_s, count(*) FILTER (kind = 'A1SMS') AS msg_num
FROM s GROUP BY ALL
