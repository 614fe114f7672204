-- The fields of each delivered line, without the empty ones at its end.
WITH cut AS (
    SELECT line_id, delivered_at, string_split(rtrim(line_text, ','), ',') AS fields FROM checkpoint_lines
)
SELECT line_id, delivered_at, fields[1] AS card, fields[2] AS lon, fields[3] AS lat,
       CASE WHEN len(fields) < 3 THEN 'short' WHEN fields[1] = '' THEN 'no_key' END AS reason
FROM cut
