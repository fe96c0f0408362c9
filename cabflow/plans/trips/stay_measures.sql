-- uses: anchor_segments, track_steps
SELECT s.id, s.trip_date, start_index, min(point_time) AS start_time,
       max(point_time) FILTER (point_index <= end_index) AS end_time, s.minutes AS total_time,
       end_index - start_index + 1 AS total_points,
       round(sum(distance) FILTER (point_index BETWEEN start_index + 1 AND end_index), 2)
           AS total_distance,
       round_even(60 * total_distance / total_time * 100, 0) / 100 AS overall_speed,
       median(speed) FILTER (point_index > start_index) AS average_speed,
       avg(lat) FILTER (point_index <= end_index) AS lat,
       avg(lon) FILTER (point_index <= end_index) AS lon
FROM anchor_segments s
JOIN track_steps p
    ON p.id = s.id AND p.trip_date = s.trip_date AND point_index BETWEEN start_index AND end_index + 1
WHERE if(exit_minutes IS NULL, s.minutes > 8, s.minutes >= 8 AND exit_minutes > 8)
GROUP BY s.id, s.trip_date, start_index, end_index, s.minutes
