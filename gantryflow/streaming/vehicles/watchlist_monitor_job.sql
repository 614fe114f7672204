-- uses: feed_decode
SELECT * EXCLUDE (arrived_at),
       row_number() OVER (PARTITION BY car ORDER BY arrived_at DESC, msg_id DESC) AS history_position
FROM feed_decode m
WHERE coalesce(
    (SELECT last(change_kind ORDER BY changed_at, change_id) = 'add'
     FROM watchlist_changes c
     WHERE c.car = m.car AND change_kind IN ('add', 'remove')
       AND epoch_us(changed_at) < (epoch_us(m.arrived_at) // 5000000 + 1) * 5000000),
    car IN (SELECT car FROM watchlist))
