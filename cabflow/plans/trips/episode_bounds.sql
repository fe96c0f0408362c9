-- One row of "visits" per ping that is looked at, with the move under way at that moment.
-- uses: stay_measures
WITH RECURSIVE pings AS (
    SELECT id, trip_date, point_index AS here, point_time,
           (for_hire_light IS DISTINCT FROM 1)::INT AS occupied,
           count(*) OVER (PARTITION BY id, trip_date) AS day_size
    FROM track_pings
), stays AS (
    SELECT id, trip_date, start_index AS stay_from, start_time, end_time, total_points,
           row_number() OVER (PARTITION BY id, trip_date ORDER BY start_index) AS pending,
           count(*) OVER (PARTITION BY id, trip_date) AS day_stays
    FROM stay_measures
), visits (id, trip_date, here, began, list_from, step_from, passenger, pending, emitted) AS (
    SELECT id, trip_date, 1, 1, 1, 2, NULL::INT, 1::BIGINT,
           []::STRUCT(mobility_type TEXT, passenger INT, start_index INT, end_index INT,
                      list_from INT, step_from INT)[]
    FROM pings
    WHERE here = 1
    UNION ALL
    SELECT id, trip_date,
           if(enters, landing, here + 1),
           CASE WHEN cuts THEN here WHEN enters THEN landing ELSE began END,
           CASE WHEN cuts THEN here WHEN restarts THEN landing ELSE list_from END,
           CASE WHEN cuts THEN here + 1 WHEN restarts THEN landing ELSE step_from END,
           if(restarts, NULL, occupied),
           if(enters, least(pending + 1, day_stays), pending),
           if(cuts OR (enters AND here > began),
              [('MOVE', riding, began, here, list_from, step_from)], [])
           || if(enters, [('STAY', 0, stay_from, stay_from + total_points - 1, NULL, NULL)], [])
    FROM (
        SELECT *, coalesce(passenger, occupied) AS riding,
               here = day_size OR occupied <> riding AS cuts,
               NOT cuts AND coalesce(start_time <= point_time AND point_time < end_time, false)
                   AS enters,
               here + total_points - 1 AS landing,
               enters AND total_points > 2 AS restarts
        FROM visits
        JOIN pings USING (id, trip_date, here)
        LEFT JOIN stays USING (id, trip_date, pending)
        WHERE passenger IS NOT NULL OR here < day_size
    )
)
SELECT id, trip_date,
       row_number() OVER (PARTITION BY id, trip_date ORDER BY here, episode.mobility_type)::INT
           AS trip_sequence,
       episode.*
FROM (SELECT id, trip_date, here, unnest(emitted) AS episode FROM visits)
