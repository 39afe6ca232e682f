-- Friend count and reciprocated count per user.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
),
users AS (SELECT DISTINCT user_id FROM friend_lists),
fc AS (SELECT user_id, count(*) AS n FROM edges GROUP BY user_id),
rc AS (SELECT e.user_id, count(*) AS n
       FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
       WHERE e.user_id <> e.friend_id GROUP BY e.user_id)
SELECT u.user_id, coalesce(fc.n, 0) AS friend_count, coalesce(rc.n, 0) AS reciprocal_count
FROM users u LEFT JOIN fc USING (user_id) LEFT JOIN rc USING (user_id)
