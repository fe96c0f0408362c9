-- The non-empty lines of '.csv' files, with their ping columns and their verdict.
WITH cut AS (
    SELECT *, string_split(line, ',') AS f FROM probe_lines WHERE file_name LIKE '%.csv%' AND line <> ''
)
SELECT line_id, file_name, nullif(f[1], '') AS vehicle_id, try_cast(f[2] AS INT) AS gpsvalid,
       try_cast(f[3] AS DOUBLE) AS lat, try_cast(f[4] AS DOUBLE) AS lon,
       try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS date_time, try_cast(f[6] AS DOUBLE) AS speed,
       try_cast(f[7] AS INT) AS heading, try_cast(f[8] AS INT) AS for_hire_light,
       try_cast(f[9] AS INT) AS engine_acc, strftime(date_time, '%Y%m') AS partition_month,
       len(f) = 9 AND strftime(date_time, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM f[5]
           AND list_bool_and([regexp_full_match(x, '(-?\d+(\.\d+)?)?') FOR x IN [f[3], f[4], f[6]]])
           AND list_bool_and([
               x = '' OR (regexp_full_match(x, '-?\d+') AND try_cast(x AS INT) IS NOT NULL)
               FOR x IN [f[2], f[7], f[8], f[9]]]) AS well_formed,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN strftime(date_time, '%Y%m%d') = split_part(file_name, '.', 1) THEN 'loaded'
            ELSE 'wrong_day' END AS verdict
FROM cut
