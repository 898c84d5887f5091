WITH C AS (
  SELECT brand, model, create_time FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, model ORDER BY file_name DESC, create_time DESC NULLS LAST) AS r
    FROM handset_catalog) WHERE r = 1
)
SELECT brand, model, create_time FROM C
