-- uses: track_pings
WITH RECURSIVE anchored AS (
    SELECT unnest([0.1, 0.15, 0.3])::DOUBLE AS max_distance,
           id, trip_date, point_index, point_index AS anchor, lat, lon
    FROM track_pings
    WHERE point_index = 1
    UNION ALL
    SELECT max_distance, id, trip_date, point_index, if(km > max_distance, point_index, anchor),
           if(km > max_distance, lat, anchor_lat), if(km > max_distance, lon, anchor_lon)
    FROM (
        SELECT p.*, max_distance, a.anchor, a.lat AS anchor_lat, a.lon AS anchor_lon,
               sin(radians(a.lat)) * sin(radians(p.lat)) + cos(radians(a.lat)) * cos(radians(p.lat))
                   * cos(radians(p.lon) - radians(a.lon)) AS cosine,
               round_even(6371 * acos(if(abs(cosine) > 1, 1, cosine)) * 100, 0) / 100 AS km
        FROM anchored a
        JOIN track_pings p
            ON p.id = a.id AND p.trip_date = a.trip_date AND p.point_index = a.point_index + 1
    )
), runs AS (
    SELECT max_distance, id, trip_date, count(*) AS pings,
           round(epoch(max(date_time) - min(date_time)) / 60, 2) AS lasted,
           round(epoch(lead(min(date_time)) OVER day - min(date_time)) / 60, 2) AS left_after
    FROM anchored JOIN track_pings USING (id, trip_date, point_index)
    GROUP BY max_distance, id, trip_date, anchor
    WINDOW day AS (PARTITION BY max_distance, id, trip_date ORDER BY anchor)
), thresholds AS (
    SELECT km AS max_distance, unnest([5, 8, 15]) AS max_duration
    FROM (SELECT unnest([0.1, 0.15, 0.3])::DOUBLE AS km)
)
SELECT t.max_distance, max_duration, count(id) AS stays,
       count(DISTINCT (id, trip_date)) FILTER (id IS NOT NULL) AS vehicle_days,
       coalesce(sum(pings), 0)::BIGINT AS stay_pings, coalesce(sum(lasted), 0) AS total_minutes,
       median(lasted) AS median_minutes
FROM thresholds t
LEFT JOIN runs r ON r.max_distance = t.max_distance
    AND lasted >= max_duration AND coalesce(left_after, lasted) > max_duration
GROUP BY t.max_distance, max_duration
