-- The steps of each readable usable move; "move" tells repeated rows apart.
-- uses: parsed_trips
WITH moves AS (
    SELECT *, row_number() OVER () AS move
    FROM parsed_trips
    WHERE mobility_type = 'MOVE' AND total_points > 2 AND points IS NOT NULL
), legs AS (
    SELECT move, id, trip_date, trip_sequence, partition_month, unnest(range(1, len(points))) AS step,
           unnest(points[:-2]) AS a, unnest(points[2:]) AS b
    FROM moves
)
SELECT *, sin(radians(a.lat)) * sin(radians(b.lat))
           + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon) - radians(a.lon)) AS cosine,
       round_even(6371 * acos(if(abs(cosine) > 1, 1, cosine)) * 100, 0) / 100 AS distance,
       round_even(date_diff('second', a.time::TIME, b.time::TIME) / 60 * 100, 0) / 100 AS duration,
       if(duration = 0, 0, round_even(60 * distance / duration * 100, 0) / 100) AS speed
FROM legs
