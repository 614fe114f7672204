-- uses: arrival_window_counts
WITH grid AS (
    SELECT card, unnest(generate_series(min(minute_no), (SELECT max(minute_no) FROM arrival_window_counts))) AS minute_no
    FROM arrival_window_counts
    GROUP BY card
)
SELECT strftime(make_timestamp(minute_no * 60000000), '%Y-%m-%d:%H:%M') AS window_end, card, coalesce(flux, 0) AS flux
FROM grid LEFT JOIN arrival_window_counts USING (card, minute_no)
