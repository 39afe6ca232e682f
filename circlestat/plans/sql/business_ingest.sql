-- Typed rows of the usable business lines.
WITH business_fields AS (
  SELECT line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), '::'),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM business_lines
),
valid_businesses AS (
  SELECT line_no, f[1] AS business_id, f[2] AS full_address, coalesce(f[3], '') AS categories
  FROM business_fields WHERE len(f) >= 2 AND f[1] <> ''
)
SELECT line_no, business_id, full_address, categories FROM valid_businesses
