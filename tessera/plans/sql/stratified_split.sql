-- Exact per-label validation quotas (largest remainder) filled by MD5 order of '42:<review_id>'.
WITH r AS (
  SELECT review_id,
         lower(regexp_replace(any_value(split), '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS split,
         any_value(text) AS text, any_value(label) AS label
  FROM reviews GROUP BY review_id),
train AS (
  SELECT review_id, label FROM r
  WHERE split = 'train' AND label IN (0, 1)
    AND text IS NOT NULL AND length(regexp_replace(text, '[\t-\r\x1c-\x20\x85\p{Z}]', '', 'g')) > 0),
counts AS (SELECT label, count(*) AS n FROM train GROUP BY label),
target AS (SELECT ceil(0.2 * sum(n))::BIGINT AS t, sum(n) AS total FROM counts),
shares AS (
  SELECT label, n, (t * n) // total AS fl, t * n - ((t * n) // total) * total AS rem, t
  FROM counts, target),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos,
         t - sum(fl) OVER () AS leftover
  FROM shares),
quotas AS (SELECT label, fl + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS quota FROM ranked),
ordered AS (
  SELECT review_id, label,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || review_id::VARCHAR), review_id) AS rk
  FROM train)
SELECT o.review_id, o.label, CASE WHEN o.rk <= q.quota THEN 'val' ELSE 'train' END AS part
FROM ordered o JOIN quotas q USING (label)
