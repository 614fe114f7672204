-- The stored passages that have a possible event time, with their event day and their second of arrival.
SELECT *, DATE '1970-01-01' + (time_s // 86400)::INT AS day, epoch_us(arrived_at) // 1000000 AS arrived_s
FROM passages
WHERE time_s BETWEEN 0 AND 4102444799
