-- uses: stay_measures
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id, trip_date ORDER BY start_index)::INT AS stay_number
    FROM stay_measures
), members AS (
    SELECT *, unnest(range(start_index, start_index + total_points)) AS point_index FROM numbered
)
SELECT id, trip_date, point_index, point_time, stay_number,
       date_diff('second', start_time::TIME, point_time::TIME)::INT AS seconds_into_stay
FROM track_pings LEFT JOIN members USING (id, trip_date, point_index)
