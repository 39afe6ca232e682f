-- Staged 'id<TAB>avg' lines over the valid review lines.
WITH review_fields AS (
  SELECT line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), '::'),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM review_lines
),
parsed_reviews AS (
  SELECT line_no, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, f[4] AS stars_text,
         len(f) AS n,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
                   AND TRY_CAST(f[4] AS DOUBLE) BETWEEN 1 AND 5
              THEN TRY_CAST(f[4] AS DOUBLE) END AS stars
  FROM review_fields
),
valid_reviews AS (
  SELECT line_no, review_id, user_id, business_id, stars FROM parsed_reviews
  WHERE n >= 4 AND review_id <> '' AND user_id <> '' AND business_id <> ''
    AND stars IS NOT NULL
)
SELECT business_id || chr(9) || CAST(avg(stars) AS VARCHAR) AS line
FROM valid_reviews GROUP BY business_id
