-- uses: parsed_trips
SELECT id, trip_date, trip_sequence, mobility_type,
       CASE WHEN point_list IS NULL THEN 'missing' WHEN points IS NULL THEN 'unreadable' ELSE 'ok' END
           AS status,
       points
FROM parsed_trips
