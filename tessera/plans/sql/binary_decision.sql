-- Label, sentiment and confidence of every valid review score (positive strictly above 0.5).
WITH rs AS (SELECT model, review_id, any_value(score) AS score FROM review_scores GROUP BY model, review_id)
SELECT model, review_id, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred,
       CASE WHEN score > 0.5 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment,
       CASE WHEN score > 0.5 THEN score ELSE 1 - score END AS confidence
FROM rs WHERE score IS NOT NULL AND score BETWEEN 0 AND 1
