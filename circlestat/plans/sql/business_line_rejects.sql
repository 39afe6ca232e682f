-- Business lines that cannot be read, with the reason.
WITH business_fields AS (
  SELECT line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), '::'),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM business_lines
),
valid_businesses AS (
  SELECT line_no, f[1] AS business_id, f[2] AS full_address, coalesce(f[3], '') AS categories
  FROM business_fields WHERE len(f) >= 2 AND f[1] <> ''
)
SELECT b.line_no, l.line, CASE WHEN len(b.f) < 2 THEN 'short' ELSE 'empty_id' END AS reason
FROM business_fields b JOIN business_lines l USING (line_no)
WHERE len(b.f) < 2 OR b.f[1] = ''
