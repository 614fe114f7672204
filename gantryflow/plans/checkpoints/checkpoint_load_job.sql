-- uses: checkpoint_entries
SELECT card, lon, lat, line_id AS source_line_id
FROM checkpoint_entries
QUALIFY row_number() OVER (PARTITION BY card ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1
