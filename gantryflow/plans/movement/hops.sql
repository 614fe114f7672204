-- uses: sightings
SELECT car, from_time_s, from_card, time_s AS to_time_s, card AS to_card
FROM sightings
WHERE card <> from_card AND time_s - from_time_s BETWEEN 1 AND 1800
