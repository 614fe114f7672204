-- uses: dated_passages
WITH reads AS (
    SELECT *, coalesce(time_s - lag(time_s) OVER (PARTITION BY car, card ORDER BY time_s) > 5, true) AS opens
    FROM (SELECT DISTINCT * FROM dated_passages WHERE car <> '' AND card IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY car, card ORDER BY time_s) AS crossing FROM reads
)
SELECT passage_id, car, card, camera_id, time_s, speed, count(*) OVER w AS read_count, max(time_s) OVER w AS last_time_s
FROM numbered
WINDOW w AS (PARTITION BY car, card, crossing)
QUALIFY row_number() OVER (PARTITION BY car, card, crossing ORDER BY time_s, arrived_at, passage_id) = 1
