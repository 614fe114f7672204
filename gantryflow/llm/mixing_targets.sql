-- All sources below their limit get one number of words per weight. It is the largest that results from holding the
-- sources with the least size per weight at their limits and sharing the rest.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), rates AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER held - source_size))
        / (sum(weight) OVER () - sum(weight) OVER held + weight) AS rate
    FROM sources WINDOW held AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(rate) FROM rates)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
