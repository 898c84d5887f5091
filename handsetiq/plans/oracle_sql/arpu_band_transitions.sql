WITH raw AS (
  SELECT *,
    regexp_replace(call, '^\s+|\s+$', '', 'g') AS call_t,
    regexp_replace(msg, '^\s+|\s+$', '', 'g') AS msg_t
  FROM subscriber_months
), coded AS (
  SELECT imsi AS IMSI, month, file_name,
    coalesce(brand, '') AS brand, coalesce(model, '') AS model,
    CASE data WHEN '0-499' THEN 1 WHEN '500-999' THEN 2 WHEN '1000-1499' THEN 3 WHEN '1500-1999' THEN 4
      WHEN '2000-2499' THEN 5 WHEN '2500-2999' THEN 6 WHEN '3000-3499' THEN 7 WHEN '3500-3999' THEN 8
      WHEN '4000-4499' THEN 9 WHEN '4500-4999' THEN 10 WHEN '5000以上' THEN 11 ELSE 0 END AS data,
    CASE WHEN regexp_full_match(call_t, '-?[0-9]+') THEN TRY_CAST(call_t AS INTEGER) END AS call_duration,
    CASE WHEN regexp_full_match(msg_t, '-?[0-9]+') THEN TRY_CAST(msg_t AS INTEGER) END AS msg_num,
    CASE arpu WHEN '0-49' THEN 1 WHEN '50-99' THEN 2 WHEN '100-149' THEN 3 WHEN '150-199' THEN 4
      WHEN '200-249' THEN 5 WHEN '250-299' THEN 6 WHEN '300及以上' THEN 7 ELSE 0 END AS ARPU,
    CASE net WHEN '2G' THEN 1 WHEN '3G' THEN 2 ELSE 0 END AS net,
    CASE sex WHEN '男' THEN 0 WHEN '女' THEN 1 ELSE 2 END AS sex,
    CASE regexp_replace(age, '^\s+|\s+$', '', 'g') WHEN '17岁以下' THEN 1 WHEN '18-22' THEN 2 WHEN '23-25' THEN 3
      WHEN '26-29' THEN 4 WHEN '30-39' THEN 5 WHEN '40-49' THEN 6 WHEN '50-59' THEN 7 WHEN '60以上' THEN 8 ELSE 0 END AS age
  FROM raw
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY IMSI, month ORDER BY file_name DESC, data DESC NULLS LAST,
    call_duration DESC NULLS LAST, msg_num DESC NULLS LAST, ARPU DESC NULLS LAST, brand DESC, model DESC,
    net DESC, sex DESC, age DESC) AS rn
  FROM coded
), U AS (
  SELECT IMSI, month, brand, model, data, call_duration, msg_num, ARPU, net, sex, age,
    CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 5, 2) AS INTEGER) - 1 AS mi
  FROM ranked WHERE rn = 1
)
SELECT u.month, l.ARPU AS from_arpu, u.ARPU AS to_arpu, count(*) AS subscribers
FROM U u JOIN U l ON l.IMSI = u.IMSI AND l.mi = u.mi - 1
GROUP BY u.month, l.ARPU, u.ARPU
