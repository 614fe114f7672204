-- uses: json_fields
SELECT topic, field_name, json_type, count(*) AS messages, make_timestamp(epoch_us(min(arrived_at))) AS first_arrival,
       field_name IN ('car', 'city_code', 'county_code', 'card', 'camera_id', 'orientation', 'road_id', 'time', 'speed')
           AS known
FROM json_fields JOIN passage_feed USING (msg_id)
GROUP BY topic, field_name, json_type
