-- Distinct reviews that pass every ingest check, split normalized (shared by review jobs).
WITH r AS (
  SELECT review_id,
         lower(regexp_replace(any_value(split), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS split,
         any_value(text) AS text, any_value(label) AS label
  FROM reviews GROUP BY review_id)
SELECT * FROM r
WHERE split IN ('train', 'test', 'unsup')
  AND text IS NOT NULL AND length(regexp_replace(text, '[\t-\r\x1c-\x20\x85\p{Z}]', '', 'g')) > 0
  AND ((split IN ('train', 'test') AND label IN (0, 1)) OR (split = 'unsup' AND label IS NULL))
