-- Words of the cleaned text, with six run-together forms split in two.
WITH r AS (SELECT review_id, any_value(text) AS text FROM reviews GROUP BY review_id),
c AS (
  SELECT review_id,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
             lower(text), '[\t-\r\x1c-\x20\x85\p{Z}]', ' ', 'g'),
             '<[^>]+>', '', 'g'), '(http|www)[^ ]+', '', 'g'), '[^a-z ]', '', 'g'), ' +', ' ', 'g')) AS t
  FROM r)
SELECT review_id,
       regexp_extract_all(
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(t,
           '\bcannot\b', 'can not', 'g'), '\bgimme\b', 'gim me', 'g'), '\bgonna\b', 'gon na', 'g'),
           '\bgotta\b', 'got ta', 'g'), '\blemme\b', 'lem me', 'g'), '\bwanna\b', 'wan na', 'g'),
         '[a-z]+') AS tokens
FROM c
