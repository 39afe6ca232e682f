-- Ten best-rated Palo Alto businesses, details from the matching rows.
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
),
ranked AS (SELECT a.* FROM averages a JOIN loc USING (business_id)
           ORDER BY avg_rating DESC, business_id DESC LIMIT 10),
md AS (
  SELECT business_id, full_address, categories,
         row_number() OVER (PARTITION BY business_id
                            ORDER BY full_address NULLS FIRST, categories NULLS FIRST) AS rn
  FROM business_listings WHERE contains(lower(full_address), 'palo alto')
)
SELECT r.business_id, d.full_address, d.categories, r.avg_rating
FROM ranked r JOIN md d ON d.business_id = r.business_id AND d.rn = 1
