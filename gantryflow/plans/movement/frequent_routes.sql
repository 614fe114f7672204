-- uses: sightings
WITH stops AS (
    SELECT car, trip,
           list(card) OVER (PARTITION BY car, trip ORDER BY time_s, card ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM sightings
    WHERE card IS DISTINCT FROM from_card OR time_s - from_time_s > 1800
), routes AS (
    SELECT n::INT AS route_length, ahead[1:n] AS route, count(DISTINCT (car, trip)) AS trips,
           count(DISTINCT car) AS vehicles
    FROM stops, range(3, 6) AS lengths(n)
    WHERE len(ahead) >= n
    GROUP BY ALL
)
SELECT route_length, row_number() OVER (PARTITION BY route_length ORDER BY trips DESC, route)::INT AS rank_no,
       route, trips, vehicles
FROM routes
QUALIFY rank_no <= 100
