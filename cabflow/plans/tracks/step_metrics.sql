-- uses: track_steps
SELECT id, trip_date, point_index, distance, duration, speed FROM track_steps WHERE point_index > 1
