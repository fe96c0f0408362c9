-- uses: archived_stays
WITH stays AS (
    SELECT DISTINCT id, trip_date, start_time, end_time, lat, lon
    FROM archived_stays
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), ahead AS (
    SELECT s.*, o.id AS other
    FROM stays s
    JOIN stays o
        ON o.trip_date = s.trip_date AND o.start_time <= s.start_time AND s.start_time < o.end_time
    WHERE o.id <> s.id AND 2 * 6371000 * asin(sqrt(sin(radians(o.lat - s.lat) / 2) ^ 2
        + cos(radians(s.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - s.lon) / 2) ^ 2)) <= 150
)
SELECT id, trip_date, start_time, end_time, lat, lon, count(DISTINCT other) AS taxis_ahead
FROM stays NATURAL LEFT JOIN ahead
GROUP BY ALL
