-- First position of the largest probability, and that probability in percent.
WITH im AS (SELECT model, image_id, any_value(probs) AS probs FROM image_scores GROUP BY model, image_id)
SELECT model, image_id, (list_position(probs, list_max(probs)) - 1)::INTEGER AS pred_label,
       list_max(probs) * 100.0 AS confidence
FROM im
WHERE probs IS NOT NULL AND len(probs) = 10 AND len(list_filter(probs, lambda x: x IS NULL OR x < 0 OR x > 1)) = 0
