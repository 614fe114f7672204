-- uses: dated_passages
SELECT timezone('Asia/Shanghai', to_timestamp(time_s))::DATE AS local_day, card,
       count(*) AS flux, count(DISTINCT car) AS vehicles
FROM dated_passages
WHERE card IS NOT NULL
GROUP BY ALL
