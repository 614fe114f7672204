WITH span AS (
    SELECT floor(epoch(min(arrived_at)) / 86400)::BIGINT * 24 AS first_hour,
           floor(epoch(max(arrived_at)) / 86400)::BIGINT * 24 + 23 AS last_hour
    FROM passages
), hours AS (
    SELECT card, floor(time_s / 3600)::BIGINT AS hour_no, count(*) AS n FROM passages WHERE card IS NOT NULL GROUP BY ALL
)
SELECT card, make_timestamp(hour_no * 3600000000) AS hour_start,
       coalesce(this.n, 0) AS flux, coalesce(earlier.n, 0) AS week_before,
       (flux - week_before) / sqrt(flux + week_before) AS score, abs(score) > 3 AS anomalous
FROM hours this
FULL JOIN (SELECT card, hour_no + 168 AS hour_no, n FROM hours) earlier USING (card, hour_no)
JOIN span ON hour_no BETWEEN first_hour + 168 AND last_hour
