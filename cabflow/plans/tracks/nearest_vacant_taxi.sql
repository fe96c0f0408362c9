-- uses: track_steps
WITH pickups AS (
    SELECT * FROM track_steps WHERE light_before = 1 AND for_hire_light IS DISTINCT FROM 1
), pairs AS (
    SELECT p.id, p.trip_date, p.point_index, v.id AS other,
           2 * 6371000 * asin(least(1, sqrt(abs(sin(radians(v.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(v.lat))
                   * sin(radians(v.lon - p.lon) / 2) ^ 2)))) AS apart
    FROM pickups p
    JOIN track_pings v ON v.date_time BETWEEN p.date_time - INTERVAL 120 SECOND AND p.date_time
    WHERE v.for_hire_light = 1 AND v.id <> p.id
      AND abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND abs(v.lat) <= 90 AND abs(v.lon) <= 180
), tied AS (
    SELECT * FROM pairs
    WHERE apart <= 1000
    QUALIFY apart <= min(apart) OVER (PARTITION BY id, trip_date, point_index) + 1e-6
)
SELECT id, trip_date, point_index, min(other) AS nearest_id, min(apart) AS metres
FROM pickups LEFT JOIN tied USING (id, trip_date, point_index)
GROUP BY id, trip_date, point_index
