SELECT car, (row_number() OVER (ORDER BY count(*) DESC, car))::INT AS rank_no, count(*) AS passages_estimate
FROM passages
WHERE car <> ''
GROUP BY car
QUALIFY rank_no <= 100
