-- The usable pings, numbered within their vehicle-day.
SELECT vehicle_id AS id, date_time::DATE AS trip_date,
       row_number() OVER (
           PARTITION BY vehicle_id, date_time::DATE
           ORDER BY date_time, lat, lon, for_hire_light NULLS FIRST)::INT AS point_index,
       strftime(date_time, '%H:%M:%S') AS point_time, date_time, lat, lon, for_hire_light
FROM probe_data
WHERE vehicle_id IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0
