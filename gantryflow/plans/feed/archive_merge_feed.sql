-- uses: dated_messages
WITH offered AS (
    SELECT DATE '1970-01-01' + (coalesce(time_s, 0) // 86400)::INT AS day,
           car, city_code, county_code, coalesce(card, 0) AS card, camera_id, orientation,
           coalesce(road_id, 0) AS road_id, coalesce(time_s, 0) AS "time", coalesce(speed, 0) AS speed, true AS old
    FROM passages
    WHERE coalesce(time_s, 0) BETWEEN 0 AND 4102444799
    UNION ALL
    SELECT day, car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed, false
    FROM dated_messages
), records AS (
    SELECT * EXCLUDE (old), bool_or(old) AS was_stored, count(*) FILTER (NOT old) AS messages FROM offered GROUP BY ALL
)
SELECT day, count(*) FILTER (was_stored) AS stored, count(*) FILTER (NOT was_stored) AS inserted,
       (sum(messages) - inserted)::BIGINT AS skipped, count(*) AS merged
FROM records
GROUP BY day
