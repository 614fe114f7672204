-- uses: listing_periods
SELECT l.*, count(DISTINCT passage_id) AS hits
FROM listing_periods l
LEFT JOIN passages p ON p.car = l.car
    AND make_timestamp(epoch_us(arrived_at)) >= coalesce(listed_from, '-infinity')
    AND make_timestamp(epoch_us(arrived_at)) < coalesce(listed_to, 'infinity')
GROUP BY ALL
