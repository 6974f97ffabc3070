-- Confusion counts and rates at thresholds 0.05, 0.10, ..., 0.95 (positive when score > t).
WITH s AS (@scored_test_reviews),
t AS (SELECT round(k * 0.05, 2) AS threshold FROM range(1, 20) g(k)),
c AS (SELECT model, threshold,
             count(*) FILTER (WHERE label = 1 AND score > threshold) AS tp,
             count(*) FILTER (WHERE label = 0 AND score > threshold) AS fp,
             count(*) FILTER (WHERE label = 1 AND NOT score > threshold) AS fn,
             count(*) FILTER (WHERE label = 0 AND NOT score > threshold) AS tn
      FROM s, t GROUP BY model, threshold),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
