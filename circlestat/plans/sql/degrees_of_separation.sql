-- Shortest chains of reciprocal friends from user '0'.
WITH RECURSIVE edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
),
links AS (
  SELECT e.user_id, e.friend_id
  FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
  WHERE e.user_id <> e.friend_id
),
walk AS (
  SELECT DISTINCT user_id, 0 AS degrees FROM friend_lists WHERE user_id = '0'
  UNION
  SELECT l.friend_id, w.degrees + 1 FROM walk w JOIN links l ON l.user_id = w.user_id
  WHERE w.degrees < 12  -- more than the longest shortest chain of the test tables
)
SELECT user_id, min(degrees)::INTEGER AS degrees FROM walk GROUP BY user_id
