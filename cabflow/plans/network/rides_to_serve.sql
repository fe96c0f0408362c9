-- The rides that a minimum fleet must serve, each once.
-- uses: parsed_trips
SELECT DISTINCT id, trip_date, start_time, end_time,
       points[1].lat AS origin_lat, points[1].lon AS origin_lon,
       points[-1].lat AS destination_lat, points[-1].lon AS destination_lon
FROM parsed_trips
WHERE mobility_type = 'MOVE' AND passenger = 1 AND total_distance > 0 AND total_points > 2
  AND end_time > start_time
  AND greatest(abs(origin_lat), abs(destination_lat)) <= 90
  AND greatest(abs(origin_lon), abs(destination_lon)) <= 180
