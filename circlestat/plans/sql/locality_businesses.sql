-- Distinct ids of Palo Alto businesses.
WITH loc AS (
  SELECT DISTINCT business_id FROM business_listings
  WHERE contains(lower(full_address), 'palo alto')
)
SELECT business_id FROM loc
