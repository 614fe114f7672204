-- uses: dated_messages
SELECT day::VARCHAR AS day, road_id, count(DISTINCT car) AS flux, max(arrived_at) + INTERVAL 24 HOURS AS expires_at
FROM dated_messages
WHERE car IS NOT NULL
GROUP BY ALL
