-- Status and first failing check of every exported score, one per model and item.
WITH rs AS (SELECT model, review_id, any_value(score) AS score FROM review_scores GROUP BY model, review_id),
im AS (SELECT model, image_id, any_value(probs) AS probs FROM image_scores GROUP BY model, image_id),
checked AS (
  SELECT 'review' AS kind, model, review_id AS item_id,
         CASE WHEN score IS NULL THEN 'null_score' WHEN score < 0 OR score > 1 THEN 'out_of_range' END AS reason
  FROM rs
  UNION ALL
  SELECT 'image', model, image_id,
         CASE WHEN probs IS NULL THEN 'null_score'
              WHEN len(probs) <> 10 THEN 'bad_length'
              WHEN len(list_filter(probs, lambda x: x IS NULL OR x < 0 OR x > 1)) > 0 THEN 'out_of_range' END
  FROM im)
SELECT kind, model, item_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason
FROM checked
