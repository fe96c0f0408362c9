-- uses: track_steps AS places, area_lookup
WITH marked AS (
    SELECT *, [province, district] IS DISTINCT FROM lag([province, district]) OVER day AS arrives
    FROM places JOIN area_lookup USING (lat, lon)
    WINDOW day AS (PARTITION BY id, trip_date ORDER BY point_index)
), numbered AS (
    SELECT *, sum(arrives::INT) OVER (PARTITION BY id, trip_date ORDER BY point_index) AS visit
    FROM marked
)
SELECT id, trip_date, visit::INT AS visit_number, province, district, min(point_time) AS enter_time,
       max(point_time) AS leave_time, count(*) AS pings, coalesce(sum(distance), 0) AS distance
FROM numbered
GROUP BY id, trip_date, visit, province, district
