-- uses: track_steps
SELECT id, trip_date, min(point_time) AS start_time, max(point_time) AS end_time,
       count(*) AS total_points, coalesce(sum(distance), 0) AS total_distance,
       median(speed) AS median_speed, avg(lat) AS lat, avg(lon) AS lon
FROM track_steps
GROUP BY id, trip_date
