-- uses: checkpoint_entries
WITH RECURSIVE points AS (
    SELECT card, x, y FROM checkpoint_entries
    QUALIFY row_number() OVER (PARTITION BY card ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1 AND usable
), neighbours AS MATERIALIZED (
    SELECT a.card, b.card AS other
    FROM points a JOIN points b ON b.y BETWEEN a.y - 0.001 AND a.y + 0.001
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.y - a.y) / 2) ** 2
        + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2))) <= 0.1
), reached(card, origin) AS (
    SELECT card, card FROM points
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (card) WHERE origin < other
)
SELECT card, min(origin) AS site_card, count(*) OVER (PARTITION BY min(origin)) AS site_size FROM reached GROUP BY card
