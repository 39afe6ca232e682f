-- Per-user report on the raw friend rows.
WITH edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> ''
),
dc AS (SELECT user_id, count(*) AS n FROM edges GROUP BY user_id),
rows_ AS (
  SELECT user_id,
         count(*) AS row_count,
         count(*) FILTER (WHERE friends IS NULL) AS null_lists,
         CAST(sum(coalesce(len(friends), 0)) AS BIGINT) AS listed,
         CAST(sum(coalesce(len(list_filter(friends, lambda x: x = '')), 0)) AS BIGINT) AS empty_ids,
         bool_or(coalesce(list_contains(friends, user_id), false)) AS self_listed
  FROM friend_lists GROUP BY user_id)
SELECT r.user_id, r.row_count, r.null_lists, r.listed, r.empty_ids,
       coalesce(dc.n, 0) AS distinct_ids, r.self_listed
FROM rows_ r LEFT JOIN dc USING (user_id)
