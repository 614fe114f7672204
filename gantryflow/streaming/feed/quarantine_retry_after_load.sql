-- uses: feed_decode, located_cards, located_after_load
SELECT msg_id, car || '_' || "time" AS id, m.card, l.card IS NOT NULL AS recovered, l.lon, l.lat
FROM feed_decode m LEFT JOIN located_after_load l ON l.card = m.card::VARCHAR
WHERE car IS NOT NULL AND m.card NOT IN (SELECT card FROM located_cards)
