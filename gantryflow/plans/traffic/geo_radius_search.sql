-- uses: dated_passages, located_cards
WITH distances AS (
    SELECT card, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - 34.17) / 2) ** 2
        + cos(radians(34.17)) * cos(radians(lat)) * sin(radians(lon - 123.30) / 2) ** 2))) AS km
    FROM located_cards
)
SELECT car, count(DISTINCT passage_id) AS passages, count(DISTINCT day) AS nights,
       min(time_s) AS first_time_s, max(time_s) AS last_time_s, min(km) AS nearest_km
FROM dated_passages JOIN distances USING (card)
WHERE car <> '' AND km <= 3 AND time_s % 86400 < 6 * 3600
GROUP BY car
