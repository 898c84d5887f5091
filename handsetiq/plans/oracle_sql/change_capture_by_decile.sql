WITH s AS (SELECT DISTINCT imsi, month, model_version, score, label FROM scored_holdout WHERE score IS NOT NULL),
d AS (SELECT *, ntile(10) OVER (PARTITION BY model_version, month ORDER BY score DESC, imsi) AS decile FROM s)
SELECT model_version, month, CAST(decile AS INTEGER) AS decile, count(*) AS rows,
  count(*) FILTER (WHERE label = 1) AS positives, min(score) AS min_score
FROM d GROUP BY 1, 2, 3
