-- uses: line_fields, checkpoint_entries
SELECT line_id, card,
       CASE WHEN row_number() OVER (PARTITION BY card ORDER BY delivered_at DESC, line_id DESC) > 1 THEN 'superseded'
            WHEN try_cast(card AS BIGINT)::VARCHAR IS DISTINCT FROM card THEN 'bad_key'
            WHEN NOT usable THEN 'bad_coordinates'
            ELSE 'loaded' END AS status
FROM checkpoint_entries
WHERE line_id IS NOT NULL
UNION ALL
SELECT line_id, NULL, reason FROM line_fields WHERE reason IS NOT NULL
