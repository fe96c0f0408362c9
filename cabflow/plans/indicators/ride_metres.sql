-- Both ends, in Web Mercator metres, of the archived rides that lie on the map.
SELECT 6378137 * radians(origin_lon) AS x0, 6378137 * ln(tan(pi() / 4 + radians(origin_lat) / 2)) AS y0,
       6378137 * radians(destination_lon) AS x1,
       6378137 * ln(tan(pi() / 4 + radians(destination_lat) / 2)) AS y1
FROM od_archive
WHERE greatest(abs(origin_lat), abs(destination_lat)) < 90
  AND greatest(abs(origin_lon), abs(destination_lon)) <= 180
