SELECT file_name, month, count(*) AS rows, count(DISTINCT imsi) AS distinct_imsi,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(call, '^\s+|\s+$', '', 'g'), '-?[0-9]+'), false)
   OR NOT coalesce(regexp_full_match(regexp_replace(msg, '^\s+|\s+$', '', 'g'), '-?[0-9]+'), false)) AS malformed
FROM subscriber_months GROUP BY file_name, month
