-- Pairs of an ok train review and an ok test review with equal, non-empty cleaned text.
WITH ok AS (@ok_reviews),
c AS (SELECT review_id, split,
             trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                 lower(text), '[\t-\r\x1c-\x20\x85\p{Z}]', ' ', 'g'),
                 '<[^>]+>', '', 'g'), '(http|www)[^ ]+', '', 'g'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS t
      FROM ok WHERE split IN ('train', 'test'))
SELECT a.review_id AS train_review_id, b.review_id AS test_review_id, length(a.t)::INTEGER AS n_chars
FROM c a JOIN c b ON a.t = b.t
WHERE a.split = 'train' AND b.split = 'test' AND length(a.t) > 0
