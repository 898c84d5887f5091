WITH feats AS (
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
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY IMSI ORDER BY month DESC) AS r FROM U) WHERE r = 1
), P AS (
  SELECT IMSI, net, sex, age, brand, model FROM latest
  UNION ALL
  SELECT s.imsi, s.net, s.sex, s.age, s.brand, s.model FROM stored_profiles s
  WHERE s.imsi NOT IN (SELECT IMSI FROM latest)
), C AS (
  SELECT brand, model, create_time FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, model ORDER BY file_name DESC, create_time DESC NULLS LAST) AS r
    FROM handset_catalog) WHERE r = 1
), months(m) AS (SELECT * FROM (VALUES ('201503'), ('201504')))
SELECT u.month, u.IMSI, p.net, p.sex, p.age,
  u.data, u.call_duration, u.msg_num, u.ARPU,
  l.data AS last_data, l.call_duration AS last_call_duration, l.msg_num AS last_msg_num, l.ARPU AS last_ARPU,
  q.data AS pre_data, q.call_duration AS pre_call_duration, q.msg_num AS pre_msg_num, q.ARPU AS pre_ARPU,
  CASE WHEN u.brand = 'Apple' THEN 1 ELSE 0 END AS brand0,
  CASE WHEN u.brand = 'Samsung' THEN 1 ELSE 0 END AS brand1,
  CASE WHEN u.brand = 'Nokia' THEN 1 ELSE 0 END AS brand2,
  CASE WHEN u.brand = 'Xiaomi' THEN 1 ELSE 0 END AS brand3,
  CASE WHEN u.brand = 'Lenovo' THEN 1 ELSE 0 END AS brand4,
  CASE WHEN u.brand = 'HUAWEI' THEN 1 ELSE 0 END AS brand5,
  CASE WHEN u.brand = 'HTC' THEN 1 ELSE 0 END AS brand6,
  CASE WHEN u.brand = 'Coolpad' THEN 1 ELSE 0 END AS brand7,
  CASE WHEN u.brand = 'OPPO' THEN 1 ELSE 0 END AS brand8,
  CASE WHEN u.brand = 'BBK' THEN 1 ELSE 0 END AS brand9,
  CASE WHEN u.brand = 'ZTE' THEN 1 ELSE 0 END AS brand10,
  CASE WHEN u.brand = 'Gionee' THEN 1 ELSE 0 END AS brand11,
  CASE WHEN u.brand = 'Motorola' THEN 1 ELSE 0 END AS brand12,
  CASE WHEN u.brand = 'K-Touch' THEN 1 ELSE 0 END AS brand13,
  CASE WHEN u.brand = 'Sony' THEN 1 ELSE 0 END AS brand14,
  CASE WHEN u.brand = 'LG' THEN 1 ELSE 0 END AS brand15,
  CASE WHEN u.brand = 'SonyEricsson' THEN 1 ELSE 0 END AS brand16,
  CASE WHEN u.brand = 'Meizu' THEN 1 ELSE 0 END AS brand17,
  CASE WHEN regexp_full_match(c.create_time, '[0-9]{4}(0[1-9]|1[0-2])') THEN
      greatest(CAST(trunc(date_diff('day', make_date(CAST(substr(c.create_time,1,4) AS INT), CAST(substr(c.create_time,5,2) AS INT), 1),
                               make_date(CAST(substr(u.month,1,4) AS INT), CAST(substr(u.month,5,2) AS INT), 1)) / 30.0) AS INTEGER), -1)
      ELSE -1 END AS use_time,
  CASE WHEN l.brand <> '' AND l.model <> '' AND (u.brand <> l.brand OR u.model <> l.model) THEN 1 ELSE 0 END AS is_change
FROM months JOIN U u ON u.month = months.m
LEFT JOIN U l ON l.IMSI = u.IMSI AND l.mi = u.mi - 1
LEFT JOIN U q ON q.IMSI = u.IMSI AND q.mi = u.mi - 2
LEFT JOIN P p ON p.IMSI = u.IMSI
LEFT JOIN C c ON c.brand = u.brand AND c.model = u.model
)
SELECT month, IMSI, CAST(is_change AS DOUBLE) AS label, [CAST(coalesce(net, -1) AS DOUBLE), CAST(coalesce(sex, -1) AS DOUBLE), CAST(coalesce(age, -1) AS DOUBLE), CAST(coalesce(data, -1) AS DOUBLE), CAST(coalesce(call_duration, -1) AS DOUBLE), CAST(coalesce(msg_num, -1) AS DOUBLE), CAST(coalesce(ARPU, -1) AS DOUBLE), CAST(coalesce(last_data, -1) AS DOUBLE), CAST(coalesce(last_call_duration, -1) AS DOUBLE), CAST(coalesce(last_msg_num, -1) AS DOUBLE), CAST(coalesce(last_ARPU, -1) AS DOUBLE), CAST(coalesce(pre_data, -1) AS DOUBLE), CAST(coalesce(pre_call_duration, -1) AS DOUBLE), CAST(coalesce(pre_msg_num, -1) AS DOUBLE), CAST(coalesce(pre_ARPU, -1) AS DOUBLE), CAST(coalesce(brand0, -1) AS DOUBLE), CAST(coalesce(brand1, -1) AS DOUBLE), CAST(coalesce(brand2, -1) AS DOUBLE), CAST(coalesce(brand3, -1) AS DOUBLE), CAST(coalesce(brand4, -1) AS DOUBLE), CAST(coalesce(brand5, -1) AS DOUBLE), CAST(coalesce(brand6, -1) AS DOUBLE), CAST(coalesce(brand7, -1) AS DOUBLE), CAST(coalesce(brand8, -1) AS DOUBLE), CAST(coalesce(brand9, -1) AS DOUBLE), CAST(coalesce(brand10, -1) AS DOUBLE), CAST(coalesce(brand11, -1) AS DOUBLE), CAST(coalesce(brand12, -1) AS DOUBLE), CAST(coalesce(brand13, -1) AS DOUBLE), CAST(coalesce(brand14, -1) AS DOUBLE), CAST(coalesce(brand15, -1) AS DOUBLE), CAST(coalesce(brand16, -1) AS DOUBLE), CAST(coalesce(brand17, -1) AS DOUBLE), CAST(coalesce(use_time, -1) AS DOUBLE)] AS features FROM feats
