-- Count, mean and exact median of encoded review lengths per split.
SELECT split, count(*) AS n, avg(len(ids)) AS mean_len, quantile_cont(len(ids), 0.5) AS median_len
FROM encoded_reviews GROUP BY split
