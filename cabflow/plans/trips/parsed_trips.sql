-- The archived trips with their typed points, which are null unless the list is readable.
WITH texts AS (
    SELECT *, try_cast(if(json_valid(point_list), point_list, NULL)::JSON AS JSON[][]) AS items,
           mobility_type = 'STAY' AS stands
    FROM trip_archive
), judged AS (
    SELECT *, if(stands, len(items) = 1, len(items) >= 2) AND list_bool_and([
               coalesce(len(p) = if(stands, 2, 3)
                   AND json_type(p[-2]) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   AND json_type(p[-1]) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   AND (stands OR regexp_full_match(p[1], '"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"')), false)
               FOR p IN items]) AS readable
    FROM texts
)
SELECT * EXCLUDE (items, stands, readable),
       if(readable, [{'time': if(stands, NULL, p[1] ->> '$'), 'lat': try_cast(p[-2] AS DOUBLE),
                      'lon': try_cast(p[-1] AS DOUBLE)} FOR p IN items], NULL) AS points
FROM judged
