-- uses: feed_decode
SELECT *
FROM feed_decode
WINDOW w AS (
    PARTITION BY car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed
    ORDER BY arrived_at, msg_id
)
QUALIFY coalesce(arrived_at >= lag(arrived_at) OVER w + INTERVAL 24 HOURS, true)
