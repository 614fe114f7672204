WITH seen AS (
    SELECT car, count(DISTINCT passage_id) AS passages, make_timestamp(epoch_us(max(arrived_at))) AS last_arrival
    FROM passages
    GROUP BY car
), forms AS (
    SELECT car, translate(
        array_to_string([if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c) FOR c IN split(car, '')], ''),
        'abcdefghijklmnopqrstuvwxyz -·', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM (SELECT car FROM seen UNION SELECT car FROM watchlist)
), cuts AS (
    -- The text before and after a gap of one code point or none.
    SELECT car, form, left(form, i) AS head, substr(form, i + gap + 1) AS tail
    FROM forms, unnest(range(length(form) + 1)) AS places(i), unnest([0, 1]) AS gaps(gap)
    WHERE form <> ''
)
SELECT DISTINCT a.car AS listed_car, b.car AS seen_car, (a.form <> b.form)::INT AS distance, passages, last_arrival
FROM watchlist JOIN cuts a USING (car) JOIN cuts b USING (head, tail) JOIN seen ON seen.car = b.car
WHERE a.car <> b.car
