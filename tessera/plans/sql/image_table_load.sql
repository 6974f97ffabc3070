-- Status and first failing check of every distinct image.
WITH c AS (@valid_images)
SELECT image_id, split, label, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason FROM c
