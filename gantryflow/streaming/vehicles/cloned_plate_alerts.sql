-- uses: sightings, located_cards, card_distances
WITH steps AS (
    SELECT car, lag(time_s) OVER w AS from_time_s, lag(card) OVER w AS from_card, time_s AS to_time_s, card AS to_card
    FROM sightings JOIN located_cards USING (card)
    WINDOW w AS (PARTITION BY car ORDER BY time_s, card)
)
SELECT steps.*, distance_km
FROM steps JOIN card_distances USING (from_card, to_card)
WHERE distance_km >= 5 AND distance_km > 250 * (to_time_s - from_time_s) / 3600
