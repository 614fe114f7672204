-- uses: dated_messages
WITH marked AS (
    SELECT * REPLACE (day::VARCHAR AS day),
           arrived_s < (SELECT (epoch_us(min(arrived_at)) + epoch_us(max(arrived_at))) // 2000000 FROM passage_feed)
               AS early
    FROM dated_messages
)
SELECT 'checkpoint_passages' AS metric, day, card AS place_id,
       count(*) FILTER (early) AS flux_at_stop, count(*) AS flux_final
FROM marked
GROUP BY day, card
UNION ALL
SELECT 'road_vehicles', day, road_id, count(DISTINCT car) FILTER (early), count(DISTINCT car)
FROM marked
WHERE car IS NOT NULL
GROUP BY day, road_id
