SELECT car || '_' || time_s AS id,
       count(DISTINCT passage_id) AS passages,
       count(DISTINCT (city_code, county_code, card, camera_id, orientation, road_id, speed)) AS variants,
       count(DISTINCT card) AS cards,
       last(passage_id ORDER BY arrived_at, passage_id) AS kept_passage_id
FROM passages
WHERE car IS NOT NULL AND time_s IS NOT NULL
GROUP BY id
HAVING variants > 1
