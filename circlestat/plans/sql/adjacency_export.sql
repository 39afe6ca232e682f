-- Friendship lines of the merged friend sets.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
),
users AS (SELECT DISTINCT user_id FROM friend_lists),
sets AS (
  SELECT u.user_id,
         coalesce(list_sort(list(e.friend_id) FILTER (WHERE e.friend_id IS NOT NULL)),
                  []::VARCHAR[]) AS friends
  FROM users u LEFT JOIN edges e USING (user_id) GROUP BY u.user_id)
SELECT user_id || chr(9) || array_to_string(friends, ',') AS line FROM sets
