-- uses: located_cards
SELECT car, passage_id, card, road_id, time_s, speed, lon, lat
FROM passages LEFT JOIN located_cards USING (card)
WHERE car <> '' AND card IS NOT NULL AND time_s >= 0 AND (time_s::HUGEINT - 60) * 1000000 <= epoch_us(arrived_at)
QUALIFY row_number() OVER (PARTITION BY car ORDER BY time_s DESC, arrived_at DESC, passage_id DESC) = 1
