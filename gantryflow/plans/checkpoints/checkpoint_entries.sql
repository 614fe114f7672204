-- The stored rows and the accepted lines, and whether their coordinates are usable.
-- uses: line_fields
SELECT *,
       try_cast(lon AS DOUBLE) AS x,
       try_cast(lat AS DOUBLE) AS y,
       coalesce(regexp_full_match(lon || ',' || lat || ',', '( *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *,){2}')
                AND abs(x) <= 180 AND abs(y) <= 90, false) AS usable
FROM (
    SELECT card, lon, lat, line_id, delivered_at FROM line_fields WHERE reason IS NULL
    UNION ALL
    SELECT card, lon, lat, NULL, NULL FROM checkpoints
)
