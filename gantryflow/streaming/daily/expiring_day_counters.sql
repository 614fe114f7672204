-- uses: dated_passages
WITH steps AS (
    SELECT day, card, epoch_us(arrived_at) + 86400000000 AS expires_us, row_number() OVER w - 1 AS earlier,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER w >= 86400000000 AS restarts
    FROM dated_passages
    WHERE card IS NOT NULL
    WINDOW w AS (PARTITION BY day, card ORDER BY arrived_at)
)
SELECT day, card, count(*) - max(if(restarts, earlier, 0)) AS flux, max(if(restarts, earlier, 0)) AS lost_flux,
       make_timestamp(max(expires_us)) AS expires_at
FROM steps
GROUP BY day, card
HAVING max(expires_us) > (SELECT epoch_us(max(arrived_at)) FROM passages)
