-- Per-class precision, recall, F1 and support with accuracy, macro and weighted rows.
WITH m AS (@confusion_matrix),
per AS (
  SELECT t.model, t.true_label AS label, t.support, t.correct, p.predicted,
         CASE WHEN p.predicted = 0 THEN 0 ELSE t.correct / p.predicted END AS precision,
         CASE WHEN t.support = 0 THEN 0 ELSE t.correct / t.support END AS recall
  FROM (SELECT model, true_label, sum(n) AS support, sum(n) FILTER (WHERE true_label = pred_label) AS correct
        FROM m GROUP BY ALL) t
  JOIN (SELECT model, pred_label, sum(n) AS predicted FROM m GROUP BY ALL) p
    ON t.model = p.model AND t.true_label = p.pred_label),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM per),
s AS (SELECT model, sum(support) AS total, sum(correct) AS correct, avg(precision) AS mp, avg(recall) AS mr,
             avg(f1) AS mf, sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf
      FROM f GROUP BY model)
SELECT model, label::VARCHAR AS row_name, precision, recall, f1, support FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0 ELSE correct / total END, total FROM s
UNION ALL SELECT model, 'macro avg', mp, mr, mf, total FROM s
UNION ALL SELECT model, 'weighted avg', CASE WHEN total = 0 THEN 0 ELSE wp / total END,
                 CASE WHEN total = 0 THEN 0 ELSE wr / total END, CASE WHEN total = 0 THEN 0 ELSE wf / total END, total FROM s
