-- uses: checked_messages
WITH bursts AS (
    SELECT topic, epoch_us(arrived_at) // 60000000 AS minute_no, epoch_us(arrived_at) // 5000000 AS burst,
           count(*) AS n, count(reason) AS bad, sum(strlen(payload)) AS bytes
    FROM checked_messages
    GROUP BY ALL
), grid AS (
    SELECT topic, unnest(generate_series(min(minute_no), max(minute_no))) AS minute_no FROM bursts GROUP BY topic
)
SELECT topic, make_timestamp(minute_no * 60000000) AS minute_start,
       coalesce(sum(n), 0)::BIGINT AS messages, coalesce(sum(bad), 0)::BIGINT AS rejected,
       coalesce(sum(bytes), 0)::BIGINT AS payload_bytes, coalesce(max(n), 0) AS peak_batch
FROM grid LEFT JOIN bursts USING (topic, minute_no)
GROUP BY ALL
