-- The top-level fields of each JSON object; of a repeated name the last.
-- uses: json_objects
WITH listed AS (
    SELECT msg_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM json_objects
), walked AS (
    SELECT *,
           sum(CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END) OVER w AS depth,
           lead(token) OVER w AS after,
           lead(token, 2) OVER w AS written
    FROM listed
    WINDOW w AS (PARTITION BY msg_id ORDER BY place)
)
SELECT msg_id,
       try_cast(token AS JSON) ->> '$' AS field_name,
       CASE written[1] WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
       CASE WHEN written[1] = '"' THEN try_cast(written AS JSON) ->> '$' ELSE nullif(written, 'null') END AS text
FROM walked
WHERE depth = 1 AND after = ':'
QUALIFY row_number() OVER (PARTITION BY msg_id, field_name ORDER BY place DESC) = 1
