-- uses: dated_passages
WITH caught AS (
    SELECT car, count(DISTINCT (card, time_s // 60)) AS offences, count(DISTINCT day) AS offence_days,
           max(speed) AS top_speed
    FROM dated_passages
    WHERE car <> '' AND card IS NOT NULL AND speed > 120 AND speed <= 300
    GROUP BY car
)
SELECT *, car IN (SELECT car FROM watchlist) AS listed,
       row_number() OVER (ORDER BY offences DESC, top_speed DESC, car) AS rank_no
FROM caught
