WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY imsi, month) AS n FROM subscriber_months
)
SELECT file_name, month, imsi AS IMSI, 'bad_month' AS problem FROM r
  WHERE NOT coalesce(regexp_full_match(month, '[0-9]{4}(0[1-9]|1[0-2])'), false)
UNION ALL SELECT file_name, month, imsi, 'bad_imsi' FROM r WHERE NOT coalesce(regexp_full_match(imsi, '[0-9]{15}'), false)
UNION ALL SELECT file_name, month, imsi, 'bad_call' FROM r
  WHERE NOT coalesce(regexp_full_match(regexp_replace(call, '^\s+|\s+$', '', 'g'), '-?[0-9]+'), false)
UNION ALL SELECT file_name, month, imsi, 'bad_msg' FROM r
  WHERE NOT coalesce(regexp_full_match(regexp_replace(msg, '^\s+|\s+$', '', 'g'), '-?[0-9]+'), false)
UNION ALL SELECT file_name, month, imsi, 'late' FROM r WHERE month IS DISTINCT FROM substr(file_name, 1, 6)
UNION ALL SELECT file_name, month, imsi, 'duplicate' FROM r WHERE n > 1
