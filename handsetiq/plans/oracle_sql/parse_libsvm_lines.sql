WITH t AS (
  SELECT file_name, string_split(trim(line), ' ') AS tok FROM svm_examples
), p AS (
  SELECT file_name, CAST(tok[1] AS DOUBLE) AS label, list_filter(tok[2:], lambda x: x <> '') AS pairs FROM t
)
SELECT file_name, label,
  list_transform(pairs, lambda x: CAST(string_split(x, ':')[1] AS INTEGER)) AS indices,
  list_transform(pairs, lambda x: CAST(string_split(x, ':')[2] AS DOUBLE)) AS "values"
FROM p
