-- uses: checked_messages
SELECT msg_id, arrived_at, car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed
FROM checked_messages
WHERE reason IS NULL
