-- Ten users to suggest to each user, as text lines read from the friendship file.
WITH friend_lists AS (
  SELECT parts[1] AS user_id,
         CASE WHEN len(parts) >= 2 THEN string_split(parts[2], ',') ELSE []::VARCHAR[] END AS friends
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM friend_lines)
  WHERE regexp_full_match(parts[1], '[0-9]+')
),
edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f <> ''
),
shared AS (
  SELECT a.user_id, b.user_id AS candidate, count(*) AS n
  FROM edges a JOIN edges b USING (friend_id)
  WHERE a.user_id <> b.user_id
  GROUP BY a.user_id, b.user_id
),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY n DESC, candidate) AS place
  FROM shared s ANTI JOIN edges e ON e.user_id = s.user_id AND e.friend_id = s.candidate
)
SELECT user_id || chr(9) || string_agg(candidate, ',' ORDER BY place) AS line
FROM ranked WHERE place <= 10 GROUP BY user_id
