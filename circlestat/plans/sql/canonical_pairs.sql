-- Unordered pairs of different users with the direction flags.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
)
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       bool_or(user_id < friend_id) AS a_lists_b, bool_or(user_id > friend_id) AS b_lists_a
FROM edges WHERE user_id <> friend_id
GROUP BY 1, 2
