WITH counts AS (
    SELECT partition_month, trip_date, hour,
           count(*) FILTER (hour BETWEEN hour(start_time::TIME) AND hour(end_time::TIME)) AS n
    FROM (SELECT *, unnest(range(24)) AS hour FROM trip_archive WHERE mobility_type = 'STAY')
    GROUP BY partition_month, trip_date, hour
)
SELECT partition_month, trip_date, list(n ORDER BY hour) AS by_hour FROM counts GROUP BY ALL
