-- The cards that the stored checkpoint table can place.
-- uses: checkpoint_entries
SELECT try_cast(e.card AS BIGINT) AS card, x AS lon, y AS lat
FROM checkpoint_entries e
WHERE line_id IS NULL AND usable AND try_cast(e.card AS BIGINT)::VARCHAR = e.card
