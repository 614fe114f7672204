-- uses: dated_passages, dated_messages
SELECT day, card, count(*) FILTER (old) AS flux_before, count(*) FILTER (NOT old) AS flux_added, count(*) AS flux_after
FROM (
    SELECT day, card, true AS old FROM dated_passages WHERE card IS NOT NULL
    UNION ALL
    SELECT day, card, false FROM dated_messages
)
GROUP BY ALL
