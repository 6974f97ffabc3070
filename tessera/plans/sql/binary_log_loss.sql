-- Mean binary cross-entropy per sentiment model, probabilities clipped to [1e-7, 1 - 1e-7].
WITH s AS (@scored_test_reviews),
p AS (SELECT model, label, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM s)
SELECT model, count(*) AS n, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM p GROUP BY model
