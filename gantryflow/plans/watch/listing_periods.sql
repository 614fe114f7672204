-- The periods in which each plate was on the watch list.
WITH states AS (
    SELECT car, make_timestamp(epoch_us(changed_at)) AS since, arg_max(change_kind, change_id) = 'add' AS listed
    FROM watchlist_changes
    WHERE change_kind IN ('add', 'remove')
    GROUP BY car, changed_at
    UNION ALL
    SELECT car, NULL, true FROM watchlist
), turns AS (
    SELECT * FROM states QUALIFY listed <> lag(listed, 1, false) OVER (PARTITION BY car ORDER BY since NULLS FIRST)
)
SELECT car, count(*) FILTER (listed) OVER w AS period_no, since AS listed_from, lead(since) OVER w AS listed_to
FROM turns
WINDOW w AS (PARTITION BY car ORDER BY since NULLS FIRST)
QUALIFY listed
