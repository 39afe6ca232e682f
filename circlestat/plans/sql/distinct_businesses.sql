-- One listing row per business: the smallest address and categories, nulls first.
WITH details AS (
  SELECT business_id, full_address, categories,
         row_number() OVER (PARTITION BY business_id
                            ORDER BY full_address NULLS FIRST, categories NULLS FIRST) AS rn
  FROM business_listings
)
SELECT business_id, full_address, categories FROM details WHERE rn = 1
