-- uses: hops
WITH links AS (
    SELECT from_card, to_card, count(*) AS n, list_sort(list(to_time_s - from_time_s)) AS sorted FROM hops GROUP BY ALL
)
SELECT from_card, to_card, n AS hops, n / sum(n) OVER (PARTITION BY from_card) AS turn_share,
       sorted[ceil(0.50 * n)::INT] AS median_s, sorted[ceil(0.95 * n)::INT] AS p95_s
FROM links
