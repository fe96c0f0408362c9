-- uses: episode_bounds, stay_points
WITH moves AS (
    SELECT e.id, e.trip_date, trip_sequence, mobility_type, passenger,
           round(sum(distance) FILTER (point_index >= step_from), 2) AS total_distance,
           epoch(max(date_time) - min(date_time) FILTER (point_index >= start_index)) AS took,
           median(speed) FILTER (point_index >= step_from) AS average_speed,
           min(point_time) FILTER (point_index >= start_index) AS start_time,
           max(point_time) AS end_time, count(*)::INT AS total_points,
           list({'time': point_time, 'lat': lat, 'lon': lon} ORDER BY point_index) AS point_list
    FROM (SELECT *, unnest(generate_series(list_from, end_index)) AS point_index FROM episode_bounds) e
    JOIN track_steps USING (id, trip_date, point_index)
    GROUP BY e.id, e.trip_date, trip_sequence, mobility_type, passenger
)
SELECT id, trip_date, trip_sequence, mobility_type, passenger, total_distance,
       round_even(took / 60 * 100, 0) / 100 AS total_time,
       if(took = 0, 0, round_even(60 * total_distance / total_time * 100, 0) / 100) AS overall_speed,
       average_speed, start_time, end_time, total_points,
       '' AS sub_district, '' AS district, '' AS province, point_list,
       strftime(trip_date, '%Y%m') AS partition_month
FROM moves
UNION ALL
SELECT id, trip_date, trip_sequence, mobility_type, passenger, total_distance, total_time,
       overall_speed, average_speed, start_time, end_time, total_points, sub_district, district,
       province, [{'time': NULL::TEXT, 'lat': lat, 'lon': lon}], strftime(trip_date, '%Y%m')
FROM episode_bounds JOIN stay_points USING (id, trip_date, start_index)
WHERE mobility_type = 'STAY'
