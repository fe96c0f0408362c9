-- uses: track_steps, vehicle_day_points
WITH detours AS (
    SELECT p.id, p.trip_date, p.point_index,
           sin(radians(a.lat)) * sin(radians(b.lat))
               + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon) - radians(a.lon)) AS c,
           round_even(6371 * acos(if(abs(c) > 1, 1, c)) * 100, 0) / 100 AS km,
           round_even(date_diff('second', a.date_time, b.date_time) / 60 * 100, 0) / 100 AS took
    FROM track_steps p
    JOIN track_steps a ON (a.id, a.trip_date, a.point_index) = (p.id, p.trip_date, p.point_index - 1)
    JOIN track_steps b ON (b.id, b.trip_date, b.point_index) = (p.id, p.trip_date, p.point_index + 1)
    WHERE p.speed > 200 AND b.speed > 200
), spikes AS (
    SELECT * FROM detours WHERE round_even(60 * km / took * 100, 0) / 100 <= 200
)
SELECT * FROM vehicle_day_points ANTI JOIN spikes USING (id, trip_date, point_index)
