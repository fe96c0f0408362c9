-- uses: parsed_trips
WITH ordered AS (
    SELECT *, max(end_time) OVER (PARTITION BY id, trip_date ORDER BY start_time, end_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM parsed_trips
)
SELECT id, trip_date, count(*) AS episodes,
       count(*) - count(DISTINCT trip_sequence) AS repeated_numbers,
       max(trip_sequence) - count(DISTINCT trip_sequence) AS missing_numbers,
       count(*) FILTER (points IS NULL) AS bad_lists,
       count(*) FILTER (start_time < latest_end) AS overlapping,
       repeated_numbers + missing_numbers + bad_lists + overlapping = 0 AS is_sound
FROM ordered
GROUP BY id, trip_date
