-- The ten most frequent mistakes per image model, with class names.
WITH m AS (@confusion_matrix),
names AS (SELECT label, any_value(class_name) AS class_name FROM class_names WHERE task = 'objects' GROUP BY label),
r AS (SELECT model, true_label, pred_label, n,
             row_number() OVER (PARTITION BY model ORDER BY n DESC, true_label, pred_label) AS rank
      FROM m WHERE true_label <> pred_label AND n > 0)
SELECT r.model, r.rank::INTEGER AS rank, t.class_name AS true_class, p.class_name AS pred_class, r.n
FROM r LEFT JOIN names t ON t.label = r.true_label LEFT JOIN names p ON p.label = r.pred_label
WHERE r.rank <= 10
