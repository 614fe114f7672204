-- uses: dated_passages
WITH named AS (
    SELECT * REPLACE (coalesce(nullif(city_code, ''), 'unknown') AS city_code,
                      coalesce(nullif(county_code, ''), 'unknown') AS county_code)
    FROM dated_passages
)
SELECT day,
       CASE grouping(city_code, county_code, card)
            WHEN 0 THEN 'checkpoint' WHEN 1 THEN 'county' WHEN 3 THEN 'city' ELSE 'all' END AS area_level,
       city_code, county_code, card, count(*) AS flux, count(DISTINCT car) AS vehicles,
       avg(speed) FILTER (speed BETWEEN 0 AND 300) AS avg_speed
FROM named
GROUP BY day, ROLLUP (city_code, county_code, card)
