-- Each distinct sighting, with the plate's sighting before it and the number of its trip.
-- uses: dated_passages
WITH steps AS (
    SELECT *, lag(time_s) OVER w AS from_time_s, lag(card) OVER w AS from_card
    FROM (SELECT DISTINCT car, time_s, card, day FROM dated_passages WHERE car <> '' AND card IS NOT NULL)
    WINDOW w AS (PARTITION BY car ORDER BY time_s, card)
)
SELECT *, count(*) FILTER (time_s - from_time_s > 1800) OVER (PARTITION BY car ORDER BY time_s, card) AS trip FROM steps
