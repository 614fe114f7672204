-- uses: checkpoint_load_job, checkpoint_day_flow_job, road_day_vehicles_job, checkpoint_window_flow_job
-- uses: road_window_speed_job, watchlist_monitor_job, feed_decode, located_after_load
SELECT job_name, result_rows, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'checkpoint_load_job', count(*), count(source_line_id) FROM checkpoint_load_job
    UNION ALL SELECT 'checkpoint_day_flow_job', count(*), sum(flux) FROM checkpoint_day_flow_job
    UNION ALL SELECT 'road_day_vehicles_job', count(*), sum(flux) FROM road_day_vehicles_job
    UNION ALL SELECT 'checkpoint_window_flow_job', count(*), sum(flux) FROM checkpoint_window_flow_job
    UNION ALL SELECT 'road_window_speed_job', count(*), sum(sum_car) FROM road_window_speed_job
    UNION ALL SELECT 'watchlist_monitor_job', count(*), count(DISTINCT car) FROM watchlist_monitor_job
    UNION ALL SELECT 'passage_index_job', count(DISTINCT car || '_' || "time"), count(DISTINCT car)
              FROM feed_decode WHERE card::VARCHAR IN (SELECT card FROM located_after_load)
) AS jobs(job_name, result_rows, total)
