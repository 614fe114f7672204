-- Every message with its decoded fields and, if it is not valid, the reason.
-- uses: json_objects, json_fields
WITH judged AS (
    SELECT *,
           regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS is_number,
           try_cast(text AS DECIMAL(38, 18)) AS exact,
           CASE WHEN is_number AND exact = trunc(exact) THEN try_cast(exact AS BIGINT) END AS whole,
           CASE WHEN is_number THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN json_type = 'null' THEN true
                WHEN field_name IN ('car', 'city_code', 'county_code', 'camera_id', 'orientation')
                    THEN json_type NOT IN ('array', 'object')
                WHEN field_name IN ('card', 'road_id') THEN whole IS NOT NULL
                WHEN field_name = 'time' THEN coalesce(whole BETWEEN 0 AND 4102444799, false)
                WHEN field_name = 'speed' THEN coalesce(isfinite(number), false)
                ELSE true END AS fits
    FROM json_fields
), records AS (
    SELECT msg_id,
           bool_and(fits) AS fits,
           max(text) FILTER (field_name = 'car') AS car,
           max(text) FILTER (field_name = 'city_code') AS city_code,
           max(text) FILTER (field_name = 'county_code') AS county_code,
           max(whole) FILTER (field_name = 'card') AS card,
           max(text) FILTER (field_name = 'camera_id') AS camera_id,
           max(text) FILTER (field_name = 'orientation') AS orientation,
           max(whole) FILTER (field_name = 'road_id') AS road_id,
           max(whole) FILTER (field_name = 'time') AS "time",
           max(number) FILTER (field_name = 'speed') AS speed
    FROM judged
    GROUP BY msg_id
)
SELECT msg_id, topic, partition_no, offset_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
       car, city_code, county_code, coalesce(card, 0) AS card, camera_id, orientation,
       coalesce(road_id, 0) AS road_id, coalesce("time", 0) AS "time", coalesce(speed, 0) AS speed,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN tokens IS NULL THEN 'malformed'
            WHEN NOT fits THEN 'bad_field' END AS reason
FROM passage_feed LEFT JOIN json_objects USING (msg_id) LEFT JOIN records USING (msg_id)
