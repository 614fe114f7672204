-- uses: sightings, located_cards, card_distances
WITH stops AS (
    SELECT car, day, time_s, lon, lat, card AS to_card,
           lag(card) OVER (PARTITION BY car, day ORDER BY time_s, card) AS from_card
    FROM sightings JOIN watchlist USING (car) JOIN located_cards USING (card)
)
SELECT car, day, list(time_s ORDER BY time_s) AS times_s, list(to_card ORDER BY time_s, to_card) AS cards,
       list([lon, lat] ORDER BY time_s, to_card) AS points, coalesce(sum(distance_km), 0) AS distance_km
FROM stops LEFT JOIN card_distances USING (from_card, to_card)
GROUP BY car, day
