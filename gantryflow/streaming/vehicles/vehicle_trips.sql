-- uses: sightings
SELECT car, min(time_s) AS start_time_s, max(time_s) AS end_time_s,
       first(card ORDER BY time_s, card) AS origin_card, last(card ORDER BY time_s, card) AS destination_card,
       count(*) AS sightings, list(card ORDER BY time_s, card) AS route
FROM sightings
GROUP BY car, trip
