-- uses: hops, card_distances
SELECT hops.*, distance_km, distance_km / ((to_time_s - from_time_s) / 3600) AS section_speed
FROM hops JOIN card_distances USING (from_card, to_card)
WHERE distance_km >= 1 AND section_speed > 120 AND section_speed <= 250
