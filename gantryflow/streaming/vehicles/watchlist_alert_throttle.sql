WITH RECURSIVE hits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY car ORDER BY at_us, passage_id) AS hit_no,
           count(*) OVER (PARTITION BY car ORDER BY at_us RANGE BETWEEN UNBOUNDED PRECEDING AND 599999999 FOLLOWING)
               AS last_quiet_no
    FROM (SELECT DISTINCT passage_id, car, card, epoch_us(arrived_at) AS at_us FROM passages JOIN watchlist USING (car))
), raised AS (
    SELECT * FROM hits WHERE hit_no = 1
    UNION ALL
    SELECT hits.* FROM raised JOIN hits ON hits.car = raised.car AND hits.hit_no = raised.last_quiet_no + 1
)
SELECT passage_id, car, card, make_timestamp(at_us) AS arrived_at, last_quiet_no - hit_no AS suppressed FROM raised
