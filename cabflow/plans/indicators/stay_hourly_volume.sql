WITH counts AS (
    SELECT partition_month, strftime(trip_date, '%a') AS weekday, hour,
           count(*) FILTER (hour BETWEEN hour(start_time::TIME) AND hour(end_time::TIME)) AS n
    FROM (SELECT *, unnest(range(24)) AS hour FROM trip_archive WHERE mobility_type = 'STAY')
    GROUP BY partition_month, trip_date, hour
), week AS (
    SELECT partition_month, unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS weekday, hour
    FROM (SELECT DISTINCT partition_month, hour FROM counts)
)
SELECT partition_month, weekday, hour::INT AS hour, count(n)::INT AS dates, median(n) AS median_stays
FROM week LEFT JOIN counts USING (partition_month, weekday, hour)
GROUP BY 1, 2, 3
