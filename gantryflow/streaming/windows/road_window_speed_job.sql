-- uses: dated_messages
SELECT strftime(make_timestamp((arrived_s // 10 + i) * 10000000), '%Y-%m-%d:%H:%M:%S') AS window_end, road_id,
       avg(speed) AS avg_speed, count(*) AS sum_car
FROM dated_messages, range(1, 61) AS steps(i)
GROUP BY ALL
