-- Every numbered ping with the step into it, which is null for a day's first ping.
-- uses: track_pings
SELECT p.*, q.point_time AS time_before, q.for_hire_light AS light_before,
       sin(radians(q.lat)) * sin(radians(p.lat))
           + cos(radians(q.lat)) * cos(radians(p.lat)) * cos(radians(p.lon) - radians(q.lon)) AS cosine,
       round_even(6371 * acos(if(abs(cosine) > 1, 1, cosine)) * 100, 0) / 100 AS distance,
       round_even(date_diff('second', q.date_time, p.date_time) / 60 * 100, 0) / 100 AS duration,
       if(duration = 0, 0, round_even(60 * distance / duration * 100, 0) / 100) AS speed
FROM track_pings p
LEFT JOIN track_pings q
    ON q.id = p.id AND q.trip_date = p.trip_date AND q.point_index = p.point_index - 1
