-- uses: link_travel_times
WITH RECURSIVE used AS MATERIALIZED (
    -- Seconds and links in one number, so that its minimum breaks ties by the fewest links.
    SELECT from_card, to_card, median_s * 1000000 + 1 AS price
    FROM link_travel_times
    QUALIFY hops >= 2 AND hops * 100 >= sum(hops) OVER (PARTITION BY from_card)
), best(from_card, to_card, price) USING KEY (from_card, to_card) AS (
    SELECT * FROM used
    UNION ALL
    SELECT way.from_card, used.to_card, min(way.price + used.price)
    FROM best way
    JOIN used ON used.from_card = way.to_card
    LEFT JOIN recurring.best known ON known.from_card = way.from_card AND known.to_card = used.to_card
    WHERE known.price IS NULL OR way.price + used.price < known.price
    GROUP BY ALL
)
SELECT from_card, to_card, price // 1000000 AS travel_s, (price % 1000000)::INT AS links
FROM best
WHERE from_card <> to_card
