-- uses: track_pings
WITH kept AS (
    SELECT * FROM track_pings QUALIFY point_index = min(point_index) OVER (PARTITION BY id, date_time)
), pairs AS (
    SELECT *, lead(date_time) OVER day AS next_time,
           lead(lat) OVER day AS next_lat, lead(lon) OVER day AS next_lon
    FROM kept
    WINDOW day AS (PARTITION BY id, trip_date ORDER BY date_time)
), filled AS (
    SELECT *, epoch(next_time - date_time) AS gap,
           unnest(range(date_trunc('minute', date_time) + INTERVAL 1 MINUTE, next_time,
                        INTERVAL 1 MINUTE)) AS minute_time
    FROM pairs
    WHERE epoch(next_time - date_time) <= 300
)
SELECT id, date_time AS minute_time, lat, lon, for_hire_light FROM kept WHERE second(date_time) = 0
UNION ALL
SELECT id, minute_time, lat + (next_lat - lat) * epoch(minute_time - date_time) / gap,
       lon + (next_lon - lon) * epoch(minute_time - date_time) / gap, for_hire_light
FROM filled
