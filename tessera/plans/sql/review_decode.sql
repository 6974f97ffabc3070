-- Encoded reviews (ids capped at 20,000) turned back into words through the word index.
WITH e AS (SELECT review_id, split, label,
                  list_transform(ids, lambda x: CASE WHEN x >= 20000 THEN 2 ELSE x END) AS ids
           FROM encoded_reviews),
idx AS (@word_index_build),
u AS (SELECT review_id, unnest(ids) AS id, unnest(range(len(ids))) AS pos FROM e),
w AS (SELECT u.review_id, string_agg(coalesce(idx.word, '?'), ' ' ORDER BY u.pos) AS text
      FROM u LEFT JOIN idx ON idx.token_id = u.id GROUP BY u.review_id)
SELECT e.review_id, e.split, e.label, coalesce(w.text, '') AS text FROM e LEFT JOIN w USING (review_id)
