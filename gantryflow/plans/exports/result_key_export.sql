-- uses: dated_messages
WITH counts AS (
    SELECT concat_ws(':', 'SumCardOnDayFlux', day, card) AS result_key, count(*) AS flux, max(arrived_at) AS touched
    FROM dated_messages
    GROUP BY ALL
    UNION ALL
    SELECT concat_ws(':', 'SumRoadOnDayFlux', day, road_id), count(DISTINCT car), max(arrived_at)
    FROM dated_messages
    WHERE car IS NOT NULL
    GROUP BY ALL
)
SELECT result_key, flux::VARCHAR AS result_value,
       greatest(0, 86400 - ((SELECT epoch_us(max(arrived_at)) FROM passage_feed) - epoch_us(touched)) // 1000000)
           AS ttl_seconds
FROM counts
