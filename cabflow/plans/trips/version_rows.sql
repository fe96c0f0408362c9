-- The rows of four versions: all days but the last, all days, those without the shared id, and all
-- days again.
-- uses: ride_ends, speed_points
WITH stored AS (
    SELECT 'trip_point' AS table_name, id, trip_date, total_distance AS value FROM trip_archive
    UNION ALL SELECT 'od_occupied', id, trip_date, origin_lat FROM ride_ends
    UNION ALL SELECT 'speed_acc', id, trip_date, speed FROM speed_points
)
SELECT *, 1 AS version FROM stored WHERE trip_date < (SELECT max(trip_date) FROM trip_archive)
UNION ALL SELECT *, 2 FROM stored
UNION ALL SELECT *, 3 FROM stored WHERE id <> repeat('A', 27)
UNION ALL SELECT *, 4 FROM stored
