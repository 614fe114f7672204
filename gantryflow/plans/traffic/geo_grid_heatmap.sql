-- uses: dated_passages, located_cards
WITH RECURSIVE halved(card, step, bits, here, low, high, other, other_low, other_high) AS (
    SELECT card, 0, 0::BIGINT, lon, -180::DOUBLE, 180::DOUBLE, lat, -90::DOUBLE, 90::DOUBLE FROM located_cards
    UNION ALL
    SELECT card, step + 1, bits * 2 + (here >= (low + high) / 2)::INT, other, other_low, other_high, here,
           if(here >= (low + high) / 2, (low + high) / 2, low), if(here >= (low + high) / 2, high, (low + high) / 2)
    FROM halved
    WHERE step < 30
), cells AS (
    SELECT card, array_to_string(
        [substr('0123456789bcdefghjkmnpqrstuvwxyz', (bits >> shift) % 32 + 1, 1) FOR shift IN [25, 20, 15, 10, 5, 0]], ''
    ) AS cell
    FROM halved
    WHERE step = 30
)
SELECT cell, make_timestamp(time_s // 3600 * 3600000000) AS hour_start, count(*) AS flux, count(DISTINCT card) AS cards,
       avg(speed) FILTER (speed BETWEEN 0 AND 300) AS avg_speed
FROM dated_passages JOIN cells USING (card)
GROUP BY ALL
