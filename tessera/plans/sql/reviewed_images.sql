-- Valid scores of valid test images with truth and prediction (shared by the image metrics).
WITH im AS (SELECT model, image_id, any_value(probs) AS probs FROM image_scores GROUP BY model, image_id),
i AS (SELECT image_id, any_value(split) AS split, any_value(label) AS label, any_value(image) AS image
      FROM images GROUP BY image_id)
SELECT im.model, im.image_id, i.label AS true_label, im.probs,
       (list_position(im.probs, list_max(im.probs)) - 1)::INTEGER AS pred_label,
       list_max(im.probs) * 100.0 AS confidence
FROM im JOIN i USING (image_id)
WHERE im.probs IS NOT NULL AND len(im.probs) = 10
  AND len(list_filter(im.probs, lambda x: x IS NULL OR x < 0 OR x > 1)) = 0
  AND i.split = 'test' AND i.image IS NOT NULL AND i.image.data IS NOT NULL
  AND i.image.height = 32 AND i.image.width = 32 AND i.image.channels = 3 AND octet_length(i.image.data) = 3072
  AND i.label BETWEEN 0 AND 9
