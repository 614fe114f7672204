-- uses: located_cards
SELECT card,
       CASE WHEN card::VARCHAR IN (SELECT card FROM checkpoints) THEN 'bad_coordinates' ELSE 'missing' END AS reason,
       count(*) AS passages,
       make_timestamp(epoch_us(min(arrived_at))) AS first_arrival,
       make_timestamp(epoch_us(max(arrived_at))) AS last_arrival
FROM passages ANTI JOIN located_cards USING (card)
WHERE card IS NOT NULL
GROUP BY card
