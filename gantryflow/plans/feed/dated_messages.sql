-- The valid messages with their event day and their second of arrival.
-- uses: feed_decode
SELECT *, DATE '1970-01-01' + ("time" // 86400)::INT AS day, epoch_us(arrived_at) // 1000000 AS arrived_s
FROM feed_decode
