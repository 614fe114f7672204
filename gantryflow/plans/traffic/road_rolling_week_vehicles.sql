-- uses: dated_passages
WITH visits AS (
    SELECT DISTINCT day, road_id, car FROM dated_passages WHERE car IS NOT NULL AND road_id IS NOT NULL
), ages AS (
    SELECT report.day, road_id, car, list(report.day - visits.day) AS ago
    FROM (SELECT DISTINCT day, road_id FROM visits) report JOIN visits USING (road_id)
    WHERE visits.day <= report.day
    GROUP BY ALL
)
SELECT day, road_id,
       count(*) FILTER (list_min(ago) = 0) AS vehicles,
       count(*) FILTER (list_min(ago) <= 6) AS week_vehicles,
       count(*) FILTER (list_max(ago) = 0) AS new_vehicles,
       count(*) FILTER (list_has_all(ago, [0, 1])) AS from_yesterday
FROM ages
GROUP BY ALL
