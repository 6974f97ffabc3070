-- Rows, labeled rows, word-count range and distinct words per review split.
WITH t AS (
  SELECT r.review_id, r.split, r.label, r.text, tk.tokens
  FROM (SELECT review_id,
               lower(regexp_replace(any_value(split), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS split,
               any_value(label) AS label, any_value(text) AS text
        FROM reviews GROUP BY review_id) r
  JOIN (@review_tokenize) tk USING (review_id)),
w AS (SELECT split, count(DISTINCT word) AS distinct_words FROM (SELECT split, unnest(tokens) AS word FROM t) GROUP BY split)
SELECT t.split, count(*) AS n_reviews, count(label) AS n_labeled,
       min(len(tokens)) FILTER (WHERE text IS NOT NULL)::INTEGER AS min_words,
       max(len(tokens)) FILTER (WHERE text IS NOT NULL)::INTEGER AS max_words,
       coalesce(any_value(w.distinct_words), 0) AS distinct_words
FROM t LEFT JOIN w USING (split) GROUP BY t.split
