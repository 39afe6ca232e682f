-- For every user, how many pairs of its friends are friends of each other.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f <> '' AND f <> user_id
),
friends AS (
  SELECT e.user_id, e.friend_id
  FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
),
counts AS (SELECT user_id, count(*) AS n FROM friends GROUP BY user_id),
linked AS (
  SELECT a.user_id, count(*) AS n
  FROM friends a JOIN friends b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
  JOIN friends c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
  GROUP BY a.user_id
)
SELECT u.user_id, coalesce(c.n, 0) AS friend_count, coalesce(l.n, 0) AS linked_pairs,
       CASE WHEN c.n > 1 THEN coalesce(l.n, 0) / (c.n * (c.n - 1) / 2) END AS clustering
FROM (SELECT DISTINCT user_id FROM friend_lists) u
LEFT JOIN counts c USING (user_id) LEFT JOIN linked l USING (user_id)
