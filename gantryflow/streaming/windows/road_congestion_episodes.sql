-- uses: dated_passages
WITH congested AS (
    SELECT road_id, time_s // 600 AS slot, count(*) AS n, sum(speed) AS total,
           slot - row_number() OVER (PARTITION BY road_id ORDER BY slot) AS run
    FROM dated_passages
    WHERE road_id IS NOT NULL AND speed > 0 AND speed <= 300
    GROUP BY road_id, slot
    HAVING count(*) >= 2 AND 2 * count(*) FILTER (speed < 20) > count(*)
)
SELECT road_id, make_timestamp(min(slot) * 600000000) AS started_at, make_timestamp((max(slot) + 1) * 600000000) AS ended_at,
       sum(n)::BIGINT AS passages, sum(total) / sum(n) AS avg_speed, min(total / n) AS worst_speed
FROM congested
GROUP BY road_id, run
