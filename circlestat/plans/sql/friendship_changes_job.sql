-- Reciprocal pairs of friend_lists and friend_lines that differ in existence or mutual friends.
WITH lines AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM friend_lines
),
edges AS (
  SELECT DISTINCT state, user_id, f AS friend_id
  FROM (SELECT 'old' AS state, user_id, unnest(friends) AS f FROM friend_lists
        UNION ALL
        SELECT 'new', parts[1], unnest(string_split(parts[2], ',')) FROM lines
        WHERE regexp_full_match(parts[1], '[0-9]+') AND len(parts) >= 2)
  WHERE f IS NOT NULL AND f <> ''
),
pairs AS (
  SELECT e.state, e.user_id AS user_a, e.friend_id AS user_b
  FROM edges e JOIN edges r ON r.state = e.state AND r.user_id = e.friend_id AND r.friend_id = e.user_id
  WHERE e.user_id < e.friend_id
),
mutual AS (
  SELECT p.state, p.user_a, p.user_b, count(*) AS n
  FROM pairs p
  JOIN edges x ON x.state = p.state AND x.user_id = p.user_a
  JOIN edges y ON y.state = p.state AND y.user_id = p.user_b AND y.friend_id = x.friend_id
  GROUP BY ALL
),
counts AS (
  SELECT state, user_a, user_b, coalesce(n, 0) AS n FROM pairs LEFT JOIN mutual USING (state, user_a, user_b)
)
SELECT user_a, user_b, max(n) FILTER (WHERE state = 'old') AS old_count,
       max(n) FILTER (WHERE state = 'new') AS new_count
FROM counts GROUP BY user_a, user_b
HAVING max(n) FILTER (WHERE state = 'old') IS DISTINCT FROM max(n) FILTER (WHERE state = 'new')
