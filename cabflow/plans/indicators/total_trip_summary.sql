WITH counts AS (
    SELECT partition_month, if(passenger = 1, 'Busy', 'Vacant') AS trip_type,
           strftime(trip_date, '%a') AS weekday, count(*) AS n
    FROM trip_archive
    WHERE mobility_type = 'MOVE' AND total_points > 2
    GROUP BY partition_month, trip_type, id, trip_date
)
SELECT partition_month, trip_type, coalesce(weekday, 'All') AS day, count(*) AS vehicle_days,
       min(n) AS min_trips, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
       quantile_cont(n, 0.75) AS q3, max(n) AS max_trips
FROM counts
GROUP BY partition_month, trip_type, ROLLUP (weekday)
