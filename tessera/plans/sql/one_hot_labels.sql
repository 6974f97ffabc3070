-- Ten-element indicator vector of every valid image label.
WITH c AS (@valid_images)
SELECT image_id, label, list_transform(range(10), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END::FLOAT) AS one_hot
FROM c WHERE reason IS NULL
