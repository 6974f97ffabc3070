-- Accuracy and mean categorical cross-entropy per image model.
WITH s AS (@reviewed_images)
SELECT model, count(*) AS n, avg(CASE WHEN pred_label = true_label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(least(greatest(probs[true_label + 1], 1e-7), 1 - 1e-7))) AS cross_entropy
FROM s GROUP BY model
