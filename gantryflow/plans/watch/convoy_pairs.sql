-- uses: dated_passages
WITH reads AS (
    SELECT car, card, camera_id, time_s, day FROM dated_passages WHERE car <> ''
)
SELECT least(a.car, b.car) AS car_a, greatest(a.car, b.car) AS car_b,
       count(DISTINCT a.card) AS shared_cards, count(DISTINCT a.day) AS shared_days, min(a.time_s) AS first_time_s
FROM (SELECT *, time_s + unnest(range(6)) AS later_s FROM reads) a
JOIN reads b ON b.card = a.card AND b.camera_id = a.camera_id AND b.time_s = a.later_s
WHERE a.car <> b.car
GROUP BY ALL
HAVING shared_cards >= 3 AND shared_days >= 2
