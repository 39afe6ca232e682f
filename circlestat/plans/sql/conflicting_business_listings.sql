-- Businesses with more than one distinct (address, categories).
WITH v AS (SELECT business_id, full_address, categories, count(*) AS n
           FROM business_listings GROUP BY ALL)
SELECT business_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY business_id HAVING count(*) > 1
