-- Word ids (rank + 3) plus the four reserved ids.
SELECT (rank + 3)::INTEGER AS token_id, word FROM word_index
UNION ALL SELECT * FROM (VALUES (0, '<PAD>'), (1, '<START>'), (2, '<UNK>'), (3, '<UNUSED>')) v(token_id, word)
