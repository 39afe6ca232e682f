-- Listed, reviewed businesses with details, count and mean.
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
details AS (
  SELECT business_id, full_address, categories,
         row_number() OVER (PARTITION BY business_id
                            ORDER BY full_address NULLS FIRST, categories NULLS FIRST) AS rn
  FROM business_listings
)
SELECT a.business_id, d.full_address, d.categories, a.review_count, a.avg_rating
FROM averages a JOIN details d ON d.business_id = a.business_id AND d.rn = 1
