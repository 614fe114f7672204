-- uses: dated_passages
SELECT make_timestamp((time_s // 10 + i) * 10000000) AS window_end, road_id, avg(speed) AS avg_speed, count(*) AS sum_car
FROM dated_passages, range(1, 61) AS steps(i)
WHERE road_id IS NOT NULL AND speed BETWEEN 0 AND 300
GROUP BY ALL
