-- uses: dated_passages
SELECT day, card,
       count(*) FILTER (arrived_s < epoch(day + 2)) AS flux,
       count(*) FILTER (arrived_s >= epoch(day + 2)) AS too_late,
       epoch(day + 2) <= (SELECT epoch_us(max(arrived_at)) // 1000000 FROM passages) AS closed
FROM dated_passages
WHERE card IS NOT NULL
GROUP BY day, card
