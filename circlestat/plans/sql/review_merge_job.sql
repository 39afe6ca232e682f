-- One current row per review: the last posted, ties to the greatest of the other columns.
SELECT review_id, user_id, business_id, stars, posted_at
FROM business_reviews
QUALIFY row_number() OVER (
  PARTITION BY review_id
  ORDER BY posted_at DESC NULLS LAST, business_id DESC NULLS LAST, user_id DESC NULLS LAST,
           stars DESC NULLS LAST) = 1
