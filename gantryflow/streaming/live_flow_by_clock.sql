-- uses: arrival_window_counts
WITH grid AS (
    SELECT card, unnest(generate_series(min(minute_no), (SELECT epoch_us(max(arrived_at)) // 60000000 + 60 FROM passage_feed)))
               AS minute_no
    FROM arrival_window_counts
    GROUP BY card
)
SELECT strftime(make_timestamp(minute_no * 60000000), '%Y-%m-%d:%H:%M') AS window_end, card, coalesce(flux, 0) AS flux,
       minute_no NOT IN (SELECT minute_no FROM arrival_window_counts) AS feed_silent
FROM grid LEFT JOIN arrival_window_counts USING (card, minute_no)
