-- Fifty equal-width bins of train lengths; the last bin holds the maximum.
WITH l AS (SELECT len(ids) AS x FROM encoded_reviews WHERE split = 'train'),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM l),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) * 50.0 / (hi - lo)), 49) END::INTEGER AS bin
  FROM l, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 50.0 AS lower, lo + (g.bin + 1) * (hi - lo) / 50.0 AS upper,
       coalesce(c.n, 0) AS n
FROM range(50) g(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
