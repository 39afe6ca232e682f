-- Ten best averages of the review file with details from the business file.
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
),
business_fields AS (
  SELECT line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), '::'),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM business_lines
),
valid_businesses AS (
  SELECT line_no, f[1] AS business_id, f[2] AS full_address, coalesce(f[3], '') AS categories
  FROM business_fields WHERE len(f) >= 2 AND f[1] <> ''
),
ranked AS (SELECT business_id, avg(stars) AS avg_rating FROM valid_reviews GROUP BY business_id
           ORDER BY avg_rating DESC, business_id DESC LIMIT 10),
details AS (SELECT business_id, full_address, categories,
                   row_number() OVER (PARTITION BY business_id ORDER BY full_address, categories) AS rn
            FROM valid_businesses)
SELECT r.business_id || chr(9) || d.full_address || chr(9) || d.categories || chr(9)
       || CAST(r.avg_rating AS VARCHAR) AS line
FROM ranked r JOIN details d ON d.business_id = r.business_id AND d.rn = 1
