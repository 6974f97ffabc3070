-- One row per review with normalized split, status and the first failing check.
WITH r AS (
  SELECT review_id, any_value(title_id) AS title_id,
         lower(regexp_replace(any_value(split), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS split,
         any_value(text) AS text, any_value(rating) AS rating, any_value(label) AS label,
         any_value(posted_at) AS posted_at
  FROM reviews GROUP BY review_id),
c AS (
  SELECT *, CASE
      WHEN split IS NULL OR split NOT IN ('train', 'test', 'unsup') THEN 'bad_split'
      WHEN text IS NULL OR length(regexp_replace(text, '[\t-\r\x1c-\x20\x85\p{Z}]', '', 'g')) = 0 THEN 'missing_text'
      WHEN split IN ('train', 'test') AND (label IS NULL OR label NOT IN (0, 1)) THEN 'bad_label'
      WHEN split = 'unsup' AND label IS NOT NULL THEN 'bad_label'
    END AS reason
  FROM r)
SELECT review_id, title_id, split, text, rating, label, posted_at,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason
FROM c
