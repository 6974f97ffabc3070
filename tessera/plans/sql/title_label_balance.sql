-- Reviews, labeled reviews and positive share per title.
WITH r AS (SELECT review_id, any_value(title_id) AS title_id, any_value(label) AS label
           FROM reviews GROUP BY review_id)
SELECT title_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE label IN (0, 1)) AS n_labeled,
       count(*) FILTER (WHERE label = 1) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE label IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) FILTER (WHERE label IN (0, 1)) END
         AS positive_share
FROM r GROUP BY title_id
