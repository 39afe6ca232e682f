-- Listings between different users that are not listed back.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
)
SELECT e.user_id, e.friend_id FROM edges e
WHERE e.user_id <> e.friend_id
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
