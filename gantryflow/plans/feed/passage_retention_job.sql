WITH dated AS (
    SELECT DISTINCT passage_id, car, card, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day FROM passages
), aged AS (
    SELECT *, max(arrival_day) OVER () - arrival_day AS age FROM dated
)
SELECT arrival_day, card, CASE WHEN age < 3 THEN 'full' WHEN age < 10 THEN 'hashed' ELSE 'summary' END AS tier,
       count(*) AS passages, count(DISTINCT car) AS vehicles, count(*) FILTER (age < 10) AS stored_rows,
       min(CASE WHEN age < 3 THEN car WHEN age < 10 THEN upper(md5(car || 'roadsalt')) END) AS min_car
FROM aged
GROUP BY ALL
