SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM cdr_log WHERE line <> '' GROUP BY line HAVING count(*) > 1
