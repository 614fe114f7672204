-- uses: dated_messages
SELECT DISTINCT concat_ws(':', 'SumRoadOnDayFluxCars', day, road_id) AS result_key, car AS member,
       greatest(0, 86400 - ((SELECT epoch_us(max(arrived_at)) FROM passage_feed)
                            - epoch_us(max(arrived_at) OVER (PARTITION BY day, road_id))) // 1000000) AS ttl_seconds
FROM dated_messages
WHERE car IS NOT NULL
