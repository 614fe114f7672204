-- uses: dated_messages
SELECT day, count(*) AS messages, count(DISTINCT car) AS vehicles, min("time") AS first_time, max("time") AS last_time
FROM dated_messages
GROUP BY day
