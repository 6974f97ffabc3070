-- Valid review scores of ok test reviews with their labels (shared by the binary metrics).
WITH rs AS (SELECT model, review_id, any_value(score) AS score FROM review_scores GROUP BY model, review_id),
r AS (
  SELECT review_id,
         lower(regexp_replace(any_value(split), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS split,
         any_value(text) AS text, any_value(label) AS label
  FROM reviews GROUP BY review_id)
SELECT rs.model, rs.review_id, r.label, rs.score, CASE WHEN rs.score > 0.5 THEN 1 ELSE 0 END AS pred
FROM rs JOIN r USING (review_id)
WHERE rs.score IS NOT NULL AND rs.score BETWEEN 0 AND 1 AND r.split = 'test' AND r.label IN (0, 1)
  AND r.text IS NOT NULL AND length(regexp_replace(r.text, '[\t-\r\x1c-\x20\x85\p{Z}]', '', 'g')) > 0
