-- uses: dated_passages
WITH readings AS (
    SELECT * FROM dated_passages WHERE road_id IS NOT NULL AND speed > 0 AND speed <= 300
), hours AS (
    SELECT road_id, isodow(day) >= 6 AS weekend, (time_s // 3600 % 24)::INT AS hour_of_day,
           count(*) AS n, list_sort(list(speed)) AS sorted
    FROM readings
    GROUP BY ALL
), roads AS (
    SELECT road_id, list_sort(list(speed))[ceil(0.85 * count(*))::INT] AS free_speed FROM readings GROUP BY road_id
)
SELECT road_id, weekend, hour_of_day, n AS passages,
       sorted[ceil(0.15 * n)::INT] AS p15_speed,
       sorted[ceil(0.50 * n)::INT] AS p50_speed,
       sorted[ceil(0.85 * n)::INT] AS p85_speed,
       free_speed, free_speed / p50_speed AS congestion_index
FROM hours JOIN roads USING (road_id)
