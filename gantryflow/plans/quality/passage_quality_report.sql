SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, card,
       count(*) AS row_count,
       count(*) - count(DISTINCT passage_id) AS copies,
       count(*) FILTER (coalesce(car, '') = '') AS no_plate,
       count(*) FILTER (road_id IS NULL OR coalesce(city_code, '') = '' OR coalesce(county_code, '') = '') AS no_place,
       count(*) FILTER (time_s IS NULL OR time_s NOT BETWEEN 0 AND 4102444799) AS bad_time,
       count(*) FILTER (time_s BETWEEN 0 AND 4102444799 AND (time_s::HUGEINT - 60) * 1000000 > epoch_us(arrived_at))
           AS future_time,
       count(*) FILTER (speed IS NULL OR isnan(speed) OR speed NOT BETWEEN 0 AND 300) AS bad_speed
FROM passages
GROUP BY ALL
