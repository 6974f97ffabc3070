-- Truth, prediction, names, confidence and correctness of every scored valid test image.
WITH s AS (@reviewed_images),
names AS (SELECT label, any_value(class_name) AS class_name FROM class_names WHERE task = 'objects' GROUP BY label)
SELECT s.model, s.image_id, s.true_label, t.class_name AS true_class, s.pred_label, p.class_name AS pred_class,
       s.confidence, s.pred_label = s.true_label AS correct
FROM s LEFT JOIN names t ON t.label = s.true_label LEFT JOIN names p ON p.label = s.pred_label
