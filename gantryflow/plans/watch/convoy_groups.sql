-- uses: convoy_pairs
WITH RECURSIVE links AS (
    SELECT car_a AS car, car_b AS other FROM convoy_pairs UNION ALL SELECT car_b, car_a FROM convoy_pairs
), reached(car, origin) AS (
    SELECT car, car FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (car)
)
SELECT car, min(origin) AS group_car, count(*) AS group_size,
       count(*) FILTER (origin IN (SELECT car FROM watchlist)) AS listed_cars
FROM reached
GROUP BY car
