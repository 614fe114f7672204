-- The keys that have usable coordinates once all deliveries are loaded.
-- uses: checkpoint_entries
SELECT card, x AS lon, y AS lat
FROM checkpoint_entries
QUALIFY row_number() OVER (PARTITION BY card ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1 AND usable
