WITH readings AS (
    SELECT * FROM passages WHERE card IS NOT NULL AND camera_id IS NOT NULL AND speed BETWEEN 0 AND 300
), cameras AS (
    SELECT card, camera_id, count(*) AS passages, list_sort(list(speed))[(count(*) + 1) // 2] AS camera_median
    FROM readings
    GROUP BY card, camera_id
    HAVING count(*) >= 20
), cards AS (
    SELECT card, list_sort(list(speed))[(count(*) + 1) // 2] AS card_median FROM readings GROUP BY card
)
SELECT *, camera_median / nullif(card_median, 0) AS ratio, abs(camera_median - card_median) > card_median / 4 AS suspect
FROM cameras JOIN cards USING (card)
