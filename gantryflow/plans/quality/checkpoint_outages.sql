WITH span AS (
    SELECT epoch_us(min(arrived_at)) // 1000000 AS begin_s, epoch_us(max(arrived_at)) // 1000000 AS now_s FROM passages
), steps AS (
    SELECT card, time_s, now_s, lead(time_s) OVER (PARTITION BY card ORDER BY time_s) AS next_s
    FROM passages JOIN span ON time_s BETWEEN begin_s AND now_s
    WHERE card IS NOT NULL
)
SELECT card, time_s AS silent_from_s, coalesce(next_s, now_s) AS silent_to_s, next_s IS NULL AS ongoing
FROM steps
WHERE coalesce(next_s, now_s) - time_s > 7200
