WITH pairs AS (
  SELECT 'net' AS field, net AS raw_value FROM subscriber_months
  UNION ALL SELECT 'sex', sex FROM subscriber_months
  UNION ALL SELECT 'age', age FROM subscriber_months
  UNION ALL SELECT 'arpu', arpu FROM subscriber_months
  UNION ALL SELECT 'data', data FROM subscriber_months
)
SELECT field, raw_value,
  CASE field
    WHEN 'net' THEN CASE raw_value WHEN '2G' THEN 1 WHEN '3G' THEN 2 ELSE 0 END
    WHEN 'sex' THEN CASE raw_value WHEN '男' THEN 0 WHEN '女' THEN 1 ELSE 2 END
    WHEN 'age' THEN CASE regexp_replace(raw_value, '^\s+|\s+$', '', 'g') WHEN '17岁以下' THEN 1 WHEN '18-22' THEN 2
      WHEN '23-25' THEN 3 WHEN '26-29' THEN 4 WHEN '30-39' THEN 5 WHEN '40-49' THEN 6 WHEN '50-59' THEN 7
      WHEN '60以上' THEN 8 ELSE 0 END
    WHEN 'arpu' THEN CASE raw_value WHEN '0-49' THEN 1 WHEN '50-99' THEN 2 WHEN '100-149' THEN 3 WHEN '150-199' THEN 4
      WHEN '200-249' THEN 5 WHEN '250-299' THEN 6 WHEN '300及以上' THEN 7 ELSE 0 END
    ELSE CASE raw_value WHEN '0-499' THEN 1 WHEN '500-999' THEN 2 WHEN '1000-1499' THEN 3 WHEN '1500-1999' THEN 4
      WHEN '2000-2499' THEN 5 WHEN '2500-2999' THEN 6 WHEN '3000-3499' THEN 7 WHEN '3500-3999' THEN 8
      WHEN '4000-4499' THEN 9 WHEN '4500-4999' THEN 10 WHEN '5000以上' THEN 11 ELSE 0 END
  END AS code,
  count(*) AS rows
FROM pairs GROUP BY field, raw_value
