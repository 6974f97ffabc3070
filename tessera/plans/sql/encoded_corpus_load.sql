-- Encoded reviews with every id at or above 20,000 replaced by 2.
SELECT review_id, split, label,
       list_transform(ids, lambda x: CASE WHEN x >= 20000 THEN 2 ELSE x END) AS ids,
       len(ids)::INTEGER AS n_ids
FROM encoded_reviews
