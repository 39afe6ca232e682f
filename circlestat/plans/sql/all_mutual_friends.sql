-- Mutual-friend list of every reciprocal pair.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
),
pairs AS (
  SELECT e.user_id AS user_a, e.friend_id AS user_b
  FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
  WHERE e.user_id < e.friend_id
),
mutual AS (
  SELECT p.user_a, p.user_b, x.friend_id
  FROM pairs p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
),
lists AS (
  SELECT p.user_a, p.user_b,
         coalesce(list_sort(list(m.friend_id) FILTER (WHERE m.friend_id IS NOT NULL)),
                  []::VARCHAR[]) AS mutual_friends,
         count(m.friend_id) AS mutual_count
  FROM pairs p LEFT JOIN mutual m USING (user_a, user_b)
  GROUP BY p.user_a, p.user_b
)
SELECT user_a, user_b, mutual_friends FROM lists
