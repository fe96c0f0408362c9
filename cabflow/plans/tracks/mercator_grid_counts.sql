-- uses: positioned_pings
SELECT hour(date_time)::INT AS hour, floor(6378137 * radians(lon) / 500)::BIGINT AS cell_x,
       floor(6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) / 500)::BIGINT AS cell_y,
       count(*) AS pings, count(*) FILTER (for_hire_light = 1) AS vacant_pings,
       count(DISTINCT vehicle_id) AS vehicles
FROM positioned_pings
WHERE vehicle_id IS NOT NULL AND abs(lat) < 90 AND abs(lon) <= 180
GROUP BY 1, 2, 3
