-- Each readable stay once for every hour that it touches.
-- uses: archived_stays
SELECT partition_month, id, trip_date, trip_sequence, lat, lon, province, total_time,
       unnest(generate_series(hour(start_time::TIME), hour(end_time::TIME)))::INT AS hour
FROM archived_stays
