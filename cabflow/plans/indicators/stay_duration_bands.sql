WITH banded AS (
    SELECT *, unnest(['<15', '<=15', '15-200', '>200']) AS band,
           unnest([total_time < 15, total_time <= 15, total_time > 15 AND total_time <= 200,
                   total_time > 200]) AS fits
    FROM trip_archive
    WHERE mobility_type = 'STAY' AND province = 'Velmora'
), hourly AS (
    SELECT partition_month, district, band, h, count(*) AS n, sum(total_time) AS total,
           count(*) FILTER (h BETWEEN hour(start_time::TIME) AND hour(end_time::TIME)) AS touching
    FROM (SELECT *, unnest(range(24)) AS h FROM banded WHERE fits)
    GROUP BY ALL
)
SELECT partition_month, district, band, max(n) AS stays, max(total) AS minutes,
       list(touching ORDER BY h) AS by_hour
FROM hourly
GROUP BY ALL
