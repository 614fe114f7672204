-- uses: vehicle_trips
WITH places AS (
    SELECT came.car, came.destination_card AS card, count(*) AS stays,
           sum(went.start_time_s - came.end_time_s)::BIGINT AS total_s,
           count(*) FILTER (went.start_time_s // 86400 <> came.end_time_s // 86400) AS overnight_stays,
           max(went.start_time_s) AS last_left_s
    FROM vehicle_trips AS came ASOF JOIN vehicle_trips AS went ON came.car = went.car AND came.end_time_s < went.start_time_s
    WHERE came.destination_card = went.origin_card
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY car ORDER BY overnight_stays DESC, total_s DESC, card))::INTEGER AS rank_no
FROM places
