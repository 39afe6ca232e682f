-- Mean and count of valid ratings per business and UTC month of posting.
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
  SELECT business_id, date_trunc('month', posted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month, count(*) AS review_count, avg(rating) AS avg_rating
  FROM rated WHERE rating IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
)
SELECT business_id, month, review_count, avg_rating FROM averages
