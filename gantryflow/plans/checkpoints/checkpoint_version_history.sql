-- uses: checkpoint_entries
WITH states AS (
    SELECT card, lon, lat, make_timestamp(epoch_us(delivered_at)) AS valid_from
    FROM checkpoint_entries
    QUALIFY row_number() OVER (PARTITION BY card, delivered_at ORDER BY line_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY [lon, lat] IS DISTINCT FROM lag([lon, lat]) OVER (PARTITION BY card ORDER BY valid_from NULLS FIRST)
)
SELECT card, row_number() OVER w AS version_no, lon, lat, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY card ORDER BY valid_from NULLS FIRST)
