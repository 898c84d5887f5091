SELECT brand, model, count(DISTINCT coalesce('v' || create_time, 'null')) AS versions,
  count(DISTINCT file_name) AS files
FROM handset_catalog GROUP BY brand, model
HAVING count(DISTINCT coalesce('v' || create_time, 'null')) > 1
