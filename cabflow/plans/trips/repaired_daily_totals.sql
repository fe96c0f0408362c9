-- The daily totals of all three tables, derived afresh from the whole clean archive.
-- uses: clean_trips AS trip_archive, ride_ends, speed_points
SELECT table_name, trip_date, count(*) AS stored_rows, count(DISTINCT id) AS vehicles,
       sum(value) AS total
FROM (SELECT 'trip_point' AS table_name, id, trip_date, total_distance AS value FROM clean_trips
      UNION ALL SELECT 'od_occupied', id, trip_date, origin_lat FROM ride_ends
      UNION ALL SELECT 'speed_acc', id, trip_date, speed FROM speed_points)
GROUP BY table_name, trip_date
