WITH s AS (
  SELECT DISTINCT imsi, month, model_version, score, label FROM scored_holdout WHERE score IS NOT NULL
), pairs AS (
  SELECT p.model_version, p.month,
    sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
    count(*) AS n_pairs
  FROM s p JOIN s n ON p.model_version = n.model_version AND p.month = n.month AND p.label = 1 AND n.label = 0
  GROUP BY 1, 2
)
SELECT g.model_version, g.month, g.rows, g.positives, pairs.wins / pairs.n_pairs AS auc
FROM (SELECT model_version, month, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives FROM s GROUP BY 1, 2) g
LEFT JOIN pairs ON pairs.model_version = g.model_version AND pairs.month = g.month
