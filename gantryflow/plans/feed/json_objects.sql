-- The tokens of each payload that is exactly one strict JSON object. A text is JSON if its
-- outline of strings (s), other values (v) and punctuation can be folded into a single value.
WITH tokenised AS (
    SELECT msg_id,
           regexp_extract_all(payload,
               '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
               || '|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|[^ \t\r\n]') AS tokens
    FROM passage_feed
), outlined AS (
    SELECT *, array_to_string([
        CASE WHEN t IN ('{', '}', '[', ']', ':', ',') THEN t
             WHEN t LIKE '"%"' THEN 's'
             WHEN length(t) > 1 OR t BETWEEN '0' AND '9' THEN 'v'
             ELSE '?' END
        FOR t IN tokens], '') AS outline
    FROM tokenised
    WHERE tokens[1] = '{'
)
SELECT msg_id, tokens
FROM outlined
WHERE 'v' = list_reduce(
    [t FOR t IN tokens IF t IN ('{', '[')],
    lambda folded, t: regexp_replace(folded, '\[([sv](,[sv])*)?\]|\{(s:[sv](,s:[sv])*)?\}', 'v', 'g'),
    outline)
