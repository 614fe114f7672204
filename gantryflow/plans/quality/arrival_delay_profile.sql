-- uses: dated_passages
WITH delays AS (
    SELECT card, count(*) AS n, list_sort(list(arrived_s - time_s)) AS sorted
    FROM dated_passages
    WHERE card IS NOT NULL
    GROUP BY card
)
SELECT card, n AS passages,
       sorted[ceil(0.50 * n)::INT] AS p50_delay_s,
       sorted[ceil(0.95 * n)::INT] AS p95_delay_s,
       sorted[ceil(0.99 * n)::INT] AS p99_delay_s,
       sorted[n] AS max_delay_s,
       len([d FOR d IN sorted IF d > 60]) AS over_minute,
       len([d FOR d IN sorted IF d > 86400]) AS over_day
FROM delays
