-- uses: track_steps
WITH timed AS (
    SELECT *, row_number() OVER (PARTITION BY id, trip_date ORDER BY point_index) AS n
    FROM track_steps
    WHERE duration <> 0
), fast AS (
    SELECT *, n - row_number() OVER (PARTITION BY id, trip_date ORDER BY n) AS run
    FROM timed
    WHERE speed > 80 AND speed <= 200
)
SELECT id, trip_date, min(point_index) AS first_step, min(time_before) AS start_time,
       max(point_time) AS end_time, count(*)::INT AS fast_steps, sum(distance) AS distance,
       max(speed) AS max_speed
FROM fast
GROUP BY id, trip_date, run
HAVING count(*) >= 2
