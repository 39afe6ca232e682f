-- The ten businesses whose reviewers overlap most with each business's own.
WITH reviewers AS (
  SELECT DISTINCT business_id, user_id FROM business_reviews WHERE user_id IS NOT NULL
),
sizes AS (SELECT business_id, count(*) AS n FROM reviewers GROUP BY business_id),
shared AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared_reviewers
  FROM reviewers a JOIN reviewers b USING (user_id)
  WHERE a.business_id <> b.business_id
  GROUP BY a.business_id, b.business_id
),
ranked AS (
  SELECT s.*, shared_reviewers / (a.n + b.n - shared_reviewers) AS similarity
  FROM shared s JOIN sizes a USING (business_id) JOIN sizes b ON b.business_id = s.similar_id
)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
                          ORDER BY similarity DESC, shared_reviewers DESC, similar_id)::INT AS rank,
       similar_id, shared_reviewers, similarity
FROM ranked QUALIFY rank <= 10
