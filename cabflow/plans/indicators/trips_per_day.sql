SELECT partition_month, id, trip_date, if(passenger = 1, 'Busy', 'Vacant') AS trip_type,
       count(*) AS trips
FROM trip_archive
WHERE mobility_type = 'MOVE' AND total_points > 2
GROUP BY ALL
