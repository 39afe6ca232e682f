-- Palo Alto ratings grouped per non-null user, sorted ascending.
WITH rated AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?')
                   AND TRY_CAST(regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
                       BETWEEN 1 AND 5
              THEN TRY_CAST(regexp_replace(stars, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
         END AS rating
  FROM business_reviews
),
averages AS (
  SELECT business_id, count(*) AS review_count, avg(rating) AS avg_rating
  FROM rated WHERE rating IS NOT NULL GROUP BY business_id
),
loc AS (
  SELECT DISTINCT business_id FROM business_listings
  WHERE contains(lower(full_address), 'palo alto')
)
SELECT user_id, count(*) AS review_count, list_sort(list(rating)) AS ratings
FROM rated
WHERE rating IS NOT NULL AND user_id IS NOT NULL
  AND business_id IN (SELECT business_id FROM loc)
GROUP BY user_id
