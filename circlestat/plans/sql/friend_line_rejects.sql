-- Friendship lines that cannot be read, with the reason.
WITH b AS (SELECT line_no, line, regexp_replace(line, '\r$', '') AS body FROM friend_lines)
SELECT line_no, line,
       CASE WHEN body = '' THEN 'blank' ELSE 'bad_user' END AS reason
FROM b
WHERE body = '' OR NOT regexp_full_match(string_split(body, chr(9))[1], '[0-9]+')
