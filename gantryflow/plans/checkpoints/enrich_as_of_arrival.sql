-- uses: checkpoint_entries
SELECT passage_id, p.card,
       CASE WHEN e.card IS NULL THEN 'missing' WHEN usable THEN 'located' ELSE 'bad_coordinates' END AS status,
       CASE WHEN usable THEN x END AS lon, CASE WHEN usable THEN y END AS lat, line_id AS source_line_id
FROM passages p
LEFT JOIN checkpoint_entries e ON e.card = p.card::VARCHAR AND coalesce(delivered_at, '-infinity') <= arrived_at
QUALIFY row_number() OVER (PARTITION BY passage_id ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1
