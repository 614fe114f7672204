-- uses: checkpoint_day_flow_job, road_day_vehicles_job, road_window_speed_job
SELECT job_name, period, place_id, flux, avg_speed, make_timestamp(expires_us) AS expires_at
FROM (
    SELECT 'checkpoint_day_flow_job' AS job_name, day AS period, card AS place_id, flux, NULL::DOUBLE AS avg_speed,
           epoch_us(expires_at) AS expires_us
    FROM checkpoint_day_flow_job
    UNION ALL
    SELECT 'road_day_vehicles_job', day, road_id, flux, NULL, epoch_us(expires_at) FROM road_day_vehicles_job
    UNION ALL
    SELECT 'road_window_speed_job', window_end, road_id, sum_car, avg_speed,
           epoch_us(strptime(window_end, '%Y-%m-%d:%H:%M:%S') + INTERVAL 24 HOURS)
    FROM road_window_speed_job
)
WHERE expires_us > (SELECT epoch_us(max(arrived_at)) FROM passage_feed)
