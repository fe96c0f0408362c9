-- uses: archived_stays
WITH stays AS (
    SELECT DISTINCT id, trip_date, trip_date + start_time::TIME AS began,
           trip_date + end_time::TIME AS ended, lat, lon
    FROM archived_stays
), paired AS (
    SELECT *, row_number() OVER taxi AS n, lag(stays) OVER taxi AS last
    FROM stays
    WINDOW taxi AS (PARTITION BY id ORDER BY began, ended, lat, lon)
), chained AS (
    SELECT *, max(if(
               trip_date = last.trip_date + 1 AND epoch(began - last.ended) <= 480
               AND 2 * 6371 * asin(sqrt(abs(sin(radians(lat - last.lat) / 2) ^ 2 + cos(radians(lat))
                   * cos(radians(last.lat)) * sin(radians(lon - last.lon) / 2) ^ 2))) <= 0.15,
               NULL, n)) OVER (PARTITION BY id ORDER BY n) AS head
    FROM paired
)
SELECT id, min(began) AS stay_start, arg_max(ended, n) AS stay_end, count(*)::INT AS pieces,
       epoch(stay_end - stay_start) / 60 AS minutes, arg_min(lat, n) AS lat, arg_min(lon, n) AS lon
FROM chained
GROUP BY id, head
HAVING count(*) >= 2
