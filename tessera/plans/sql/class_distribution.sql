-- Count and share of each label per split, for valid reviews and valid images.
WITH rows AS (
  SELECT 'reviews' AS dataset, split, label FROM (@ok_reviews) WHERE split IN ('train', 'test')
  UNION ALL
  SELECT 'images', split, label FROM (@valid_images) WHERE reason IS NULL),
c AS (SELECT dataset, split, label, count(*) AS n FROM rows GROUP BY ALL)
SELECT dataset, split, label, n, 100.0 * n / sum(n) OVER (PARTITION BY dataset, split) AS pct FROM c
