-- uses: dated_messages
SELECT day::VARCHAR AS day, card, count(*) AS flux, max(arrived_at) + INTERVAL 24 HOURS AS expires_at
FROM dated_messages
GROUP BY ALL
