WITH stated AS (
    SELECT card, arrived_at, unnest(['road_id', 'county_code', 'city_code']) AS field,
           unnest([road_id::VARCHAR, county_code, city_code]) AS stray_value
    FROM passages
)
SELECT card, field, first(stray_value) OVER (PARTITION BY card, field ORDER BY count(*) DESC, stray_value) AS usual_value,
       stray_value, count(*) AS passages, count(*) / sum(count(*)) OVER (PARTITION BY card, field) AS share,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM stated
WHERE card IS NOT NULL AND stray_value <> ''
GROUP BY card, field, stray_value
QUALIFY stray_value <> usual_value
