-- uses: vehicle_trips
SELECT origin_card, destination_card, count(*) AS trips, count(DISTINCT car) AS vehicles,
       count(*) FILTER (start_time_s % 86400 < 43200) AS morning_trips, avg(end_time_s - start_time_s) AS avg_duration_s
FROM vehicle_trips
WHERE sightings >= 2
GROUP BY ALL
