-- Counts by true and predicted class per image model, all 100 pairs.
WITH s AS (@reviewed_images),
grid AS (SELECT m.model, t.x AS true_label, p.x AS pred_label
         FROM (SELECT DISTINCT model FROM s) m, range(10) t(x), range(10) p(x)),
c AS (SELECT model, true_label, pred_label, count(*) AS n FROM s GROUP BY ALL)
SELECT g.model, g.true_label::INTEGER AS true_label, g.pred_label::INTEGER AS pred_label, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN c USING (model, true_label, pred_label)
