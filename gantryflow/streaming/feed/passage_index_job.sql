-- uses: feed_decode, located_cards
SELECT car, camera_id, "time", speed, road_id, card, orientation, county_code, city_code, lon, lat,
       car || '_' || "time" AS id, [lon, lat] AS location, "time" * 1000 AS _timestamp
FROM feed_decode JOIN located_cards USING (card)
WHERE car IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, msg_id DESC) = 1
