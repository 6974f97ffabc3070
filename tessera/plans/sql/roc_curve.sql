-- ROC points per sentiment model: one per distinct score, plus the origin.
WITH s AS (@scored_test_reviews),
per AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM s GROUP BY model, score),
pts AS (SELECT model, score AS threshold,
               sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
               sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(neg) OVER (PARTITION BY model) AS nn, sum(pos) OVER (PARTITION BY model) AS np FROM per),
allp AS (SELECT * FROM pts
         UNION ALL SELECT DISTINCT model, NULL, 0, 0, nn, np FROM pts)
SELECT model, threshold, fp, tp, CASE WHEN nn = 0 THEN 0 ELSE fp / nn END AS fpr,
       CASE WHEN np = 0 THEN 0 ELSE tp / np END AS tpr
FROM allp
