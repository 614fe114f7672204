-- uses: sightings
WITH tallies AS (
    SELECT a.car AS listed_car, b.car AS companion_car,
           count(DISTINCT a.card) AS shared_cards, count(DISTINCT (a.card, a.time_s)) AS together
    FROM (SELECT *, time_s // 30 + unnest([-1, 0, 1]) AS slot FROM sightings JOIN watchlist USING (car)) a
    JOIN sightings b ON b.card = a.card AND b.time_s // 30 = a.slot
    WHERE a.car <> b.car AND abs(a.time_s - b.time_s) <= 30
    GROUP BY ALL
)
SELECT listed_car,
       (row_number() OVER (PARTITION BY listed_car ORDER BY shared_cards DESC, together DESC, companion_car))::INT
           AS rank_no,
       companion_car, shared_cards, together
FROM tallies
QUALIFY rank_no <= 5
