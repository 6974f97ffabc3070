-- Area under the ROC curve: the chance a positive outscores a negative, ties counting half.
WITH s AS (@scored_test_reviews),
per AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM s GROUP BY model, score),
run AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY model ORDER BY score DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above
        FROM per)
SELECT model, sum(pos) AS n_pos, sum(neg) AS n_neg,
       CASE WHEN sum(pos) * sum(neg) = 0 THEN 0 ELSE sum(neg * (pos_above + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM run GROUP BY model
