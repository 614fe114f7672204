-- uses: dated_messages
WITH counted AS (
    SELECT concat_ws(':', 'SumCardOnDayFlux', day, card) AS count_key, NULL AS set_key, msg_id::VARCHAR AS item,
           arrived_s // 5 + 1 AS sync_no, epoch_us(arrived_at) AS arrived_us
    FROM dated_messages
    UNION ALL
    SELECT concat_ws(':', 'SumRoadOnDayFlux', day, road_id), concat_ws(':', 'SumRoadOnDayFluxCars', day, road_id), car,
           arrived_s // 5 + 1, epoch_us(arrived_at)
    FROM dated_messages
    WHERE car IS NOT NULL
), marked AS (
    SELECT *, (arrived_us + 86400000000 + 4999999) // 5000000 AS gone_no,
           coalesce(lag(gone_no) OVER (PARTITION BY count_key ORDER BY arrived_us) < sync_no, true) AS is_born
    FROM counted
), lives AS (
    SELECT count_key, set_key, life, min(sync_no) AS born_no, max(gone_no) AS gone_no
    FROM (SELECT *, count(*) FILTER (is_born) OVER (PARTITION BY count_key ORDER BY arrived_us) AS life FROM marked)
    GROUP BY ALL
), shown AS (
    SELECT count_key, set_key, life, item, greatest(first_no, born_no) AS sync_no
    FROM (SELECT count_key, item, min(sync_no) AS first_no FROM counted GROUP BY ALL) JOIN lives USING (count_key)
    WHERE first_no < gone_no
), changes AS (
    SELECT DISTINCT sync_no, count_key AS result_key, 'set' AS action, NULL::VARCHAR AS member,
           (count(*) OVER (PARTITION BY count_key, life ORDER BY sync_no))::VARCHAR AS result_value
    FROM shown
    UNION ALL
    SELECT sync_no, set_key, 'add', item, NULL FROM shown
    UNION ALL
    SELECT gone_no, unnest([count_key, set_key]), 'delete', NULL, NULL FROM lives
)
SELECT make_timestamp(sync_no * 5000000) AS sync_at, result_key, action, member, result_value
FROM changes
WHERE result_key IS NOT NULL AND sync_no <= (SELECT epoch_us(max(arrived_at)) // 5000000 + 1 FROM passage_feed)
