-- Review rows whose business has a listing row.
SELECT review_id, user_id, business_id, stars, posted_at FROM business_reviews
WHERE business_id IN (SELECT business_id FROM business_listings)
