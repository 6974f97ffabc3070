-- Accepted or first failing check of every distinct upload.
WITH u AS (SELECT upload_id, any_value(filename) AS filename, any_value(content) AS content
           FROM uploads GROUP BY upload_id),
c AS (SELECT upload_id, CASE
        WHEN content IS NULL THEN 'missing_file'
        WHEN filename IS NULL OR filename = '' THEN 'empty_name'
        WHEN NOT contains(filename, '.')
          OR lower(split_part(filename, '.', -1)) NOT IN ('png', 'jpg', 'jpeg', 'webp') THEN 'bad_extension'
      END AS reject_reason FROM u)
SELECT upload_id, reject_reason IS NULL AS accepted, reject_reason FROM c
