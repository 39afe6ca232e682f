-- Distinct listed edges of the merged friend sets.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
)
SELECT user_id, friend_id FROM edges
