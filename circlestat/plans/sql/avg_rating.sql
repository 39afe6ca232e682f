-- Mean and count of valid ratings per business.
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
)
SELECT business_id, review_count, avg_rating FROM averages
