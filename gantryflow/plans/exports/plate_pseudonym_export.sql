SELECT DISTINCT passage_id, upper(md5(coalesce(car, 'null') || 'roadsalt')) AS car_hash,
       city_code, county_code, card, camera_id, orientation, road_id, time_s, speed
FROM passages
