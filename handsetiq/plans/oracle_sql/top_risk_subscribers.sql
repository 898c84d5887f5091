WITH s AS (SELECT DISTINCT imsi, month, model_version, score, label FROM scored_holdout WHERE score IS NOT NULL)
SELECT model_version, month, CAST(rank AS INTEGER) AS rank, imsi AS IMSI, score, label FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version, month ORDER BY score DESC, imsi) AS rank FROM s
) WHERE rank <= 100
