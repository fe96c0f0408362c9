-- uses: track_pings
WITH RECURSIVE anchored AS (
    SELECT id, trip_date, point_index, point_index AS anchor, lat, lon
    FROM track_pings
    WHERE point_index = 1
    UNION ALL
    SELECT id, trip_date, point_index, if(far, point_index, anchor),
           if(far, lat, anchor_lat), if(far, lon, anchor_lon)
    FROM (
        SELECT p.*, a.anchor, a.lat AS anchor_lat, a.lon AS anchor_lon,
               sin(radians(a.lat)) * sin(radians(p.lat)) + cos(radians(a.lat)) * cos(radians(p.lat))
                   * cos(radians(p.lon) - radians(a.lon)) AS cosine,
               round_even(6371 * acos(if(abs(cosine) > 1, 1, cosine)) * 100, 0) / 100 > 0.15 AS far
        FROM anchored a
        JOIN track_pings p
            ON p.id = a.id AND p.trip_date = a.trip_date AND p.point_index = a.point_index + 1
    )
), runs AS (
    SELECT id, trip_date, anchor AS start_index, max(point_index) AS end_index,
           min(date_time) AS began, max(date_time) AS ended
    FROM anchored JOIN track_pings USING (id, trip_date, point_index)
    GROUP BY id, trip_date, anchor
)
SELECT id, trip_date, start_index, end_index,
       round_even(epoch(ended - began) / 60 * 100, 0) / 100 AS minutes,
       round_even(epoch(closed - began) / 60 * 100, 0) / 100 AS exit_minutes
FROM (SELECT *, lead(began) OVER (PARTITION BY id, trip_date ORDER BY start_index) AS closed FROM runs)
