WITH episodes AS (
    SELECT *, row_number() OVER (PARTITION BY id, trip_date ORDER BY start_time, end_time,
                                 mobility_type, passenger, total_distance, total_time) AS n
    FROM (SELECT DISTINCT id, trip_date, start_time, end_time, mobility_type, passenger,
                          total_distance, total_time FROM trip_archive)
), rides AS (
    SELECT id, trip_date, n AS this_ride, lag(n) OVER day AS last_ride,
           row_number() OVER day::INT AS ride_number, lag(end_time) OVER day AS dropoff_time,
           start_time AS pickup_time
    FROM episodes
    WHERE mobility_type = 'MOVE' AND passenger = 1
    WINDOW day AS (PARTITION BY id, trip_date ORDER BY n)
)
SELECT r.id, r.trip_date, ride_number, dropoff_time, pickup_time,
       coalesce(sum(total_distance) FILTER (mobility_type = 'MOVE'), 0) AS cruise_km,
       coalesce(sum(total_time) FILTER (mobility_type = 'MOVE'), 0) AS cruise_minutes,
       count(*) FILTER (mobility_type = 'STAY') AS stays,
       coalesce(sum(total_time) FILTER (mobility_type = 'STAY'), 0) AS wait_minutes
FROM rides r
LEFT JOIN episodes e ON e.id = r.id AND e.trip_date = r.trip_date AND n > last_ride AND n < this_ride
WHERE ride_number > 1
GROUP BY ALL
