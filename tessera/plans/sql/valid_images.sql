-- One row per image with the first failing check (shared by the image jobs).
WITH i AS (SELECT image_id, any_value(split) AS split, any_value(label) AS label, any_value(image) AS image
           FROM images GROUP BY image_id)
SELECT image_id, split, label, image,
       CASE WHEN image IS NULL OR image.data IS NULL THEN 'missing_image'
            WHEN coalesce(image.height <> 32 OR image.width <> 32 OR image.channels <> 3
                          OR octet_length(image.data) <> 3072, true) THEN 'bad_shape'
            WHEN label IS NULL OR label < 0 OR label > 9 THEN 'bad_label'
            WHEN split NOT IN ('train', 'test') THEN 'bad_split' END AS reason
FROM i
