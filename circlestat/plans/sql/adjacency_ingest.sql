-- Merged friend sets of the usable friendship lines.
WITH friend_lists AS (
  SELECT parts[1] AS user_id,
         CASE WHEN len(parts) >= 2 THEN string_split(parts[2], ',') ELSE []::VARCHAR[] END AS friends
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM friend_lines)
  WHERE regexp_full_match(parts[1], '[0-9]+')
),
edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
),
users AS (SELECT DISTINCT user_id FROM friend_lists)
SELECT u.user_id,
       coalesce(list_sort(list(e.friend_id) FILTER (WHERE e.friend_id IS NOT NULL)),
                []::VARCHAR[]) AS friends
FROM users u LEFT JOIN edges e USING (user_id)
GROUP BY u.user_id
