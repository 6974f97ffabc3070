-- Images, valid and quarantined rows, and shapes seen per split.
WITH c AS (@valid_images)
SELECT split, count(*) AS n_images, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined,
       coalesce(list_sort(list_distinct(list(CASE WHEN image IS NOT NULL THEN
           concat_ws('x', image.height, image.width, image.channels) END))), []) AS shapes
FROM c GROUP BY split
