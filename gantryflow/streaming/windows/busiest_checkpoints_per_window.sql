-- uses: arrival_window_counts
SELECT make_timestamp(minute_no * 60000000) AS window_end,
       (row_number() OVER (PARTITION BY minute_no ORDER BY flux DESC, card))::INT AS rank_no, card, flux
FROM arrival_window_counts
QUALIFY rank_no <= 10
