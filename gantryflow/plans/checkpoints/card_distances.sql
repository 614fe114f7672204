-- Great-circle distances between located cards.
-- uses: located_cards
SELECT a.card AS from_card, b.card AS to_card,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
FROM located_cards a JOIN located_cards b ON a.card <> b.card
