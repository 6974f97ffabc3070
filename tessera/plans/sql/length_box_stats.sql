-- Quartiles, Tukey whiskers and outliers of train lengths per label.
WITH l AS (SELECT label, len(ids) AS x FROM encoded_reviews WHERE split = 'train'),
q AS (SELECT label, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM l GROUP BY label),
w AS (SELECT l.label, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM l JOIN q USING (label) GROUP BY l.label)
SELECT q.label, q1, median, q3, whisker_low::INTEGER AS whisker_low, whisker_high::INTEGER AS whisker_high,
       (SELECT count(*) FROM l WHERE l.label = q.label AND (x < whisker_low OR x > whisker_high)) AS n_outliers
FROM q JOIN w USING (label)
