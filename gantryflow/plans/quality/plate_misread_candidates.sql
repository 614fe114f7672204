WITH plates AS (
    SELECT car, count(DISTINCT passage_id) AS seen, list(DISTINCT card) FILTER (card IS NOT NULL) AS cards
    FROM passages
    WHERE car <> ''
    GROUP BY car
), cuts AS (
    -- The text before and after a gap of one code point or none.
    SELECT plates.*, left(car, i) AS head, substr(car, i + gap + 1) AS tail
    FROM plates, unnest(range(length(car) + 1)) AS places(i), unnest([0, 1]) AS gaps(gap)
), pairs AS (
    SELECT DISTINCT rare.car, frequent.car AS candidate, frequent.seen
    FROM cuts rare JOIN cuts frequent USING (head, tail)
    WHERE rare.seen <= 2 AND frequent.seen >= 10 AND list_has_any(rare.cards, frequent.cards)
)
SELECT car, first(candidate ORDER BY seen DESC, candidate) AS likely_car, max(seen) AS likely_passages,
       count(*) AS candidates
FROM pairs
GROUP BY car
