-- uses: dated_passages
SELECT make_timestamp((time_s // 60 + i) * 60000000) AS window_end, card, count(*) AS flux
FROM dated_passages, range(1, 6) AS steps(i)
WHERE card IS NOT NULL
GROUP BY ALL
