-- uses: dated_passages
WITH hourly AS (
    SELECT day, card, (time_s // 3600 % 24)::INT AS peak_hour, orientation FROM dated_passages WHERE card IS NOT NULL
), peaks AS (
    SELECT day, card, (sum(count(*)) OVER (PARTITION BY day, card))::BIGINT AS flux, peak_hour, count(*) AS peak_flux
    FROM hourly
    GROUP BY day, card, peak_hour
    QUALIFY row_number() OVER (PARTITION BY day, card ORDER BY count(*) DESC, peak_hour) = 1
), directions AS (
    SELECT day, card, peak_hour, orientation, count(*) AS n
    FROM hourly
    WHERE orientation <> ''
    GROUP BY day, card, peak_hour, orientation
    QUALIFY row_number() OVER (PARTITION BY day, card, peak_hour ORDER BY count(*) DESC, orientation) = 1
)
SELECT peaks.*, orientation AS main_orientation, coalesce(n, 0) AS main_flux
FROM peaks LEFT JOIN directions USING (day, card, peak_hour)
