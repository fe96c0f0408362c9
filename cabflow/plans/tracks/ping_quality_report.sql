WITH checked AS (
    SELECT *, coalesce(isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0, false) AS placed
    FROM probe_data
), unique_rows AS (
    SELECT date_time::DATE AS ping_date, count(*) AS n
    FROM (SELECT DISTINCT * FROM probe_data)
    GROUP BY 1
)
SELECT ping_date, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (vehicle_id IS NULL) AS no_vehicle,
       count(*) FILTER (NOT placed) AS no_position,
       count(*) FILTER (placed AND (abs(lat) > 90 OR abs(lon) > 180)) AS out_of_range,
       count(*) FILTER (gpsvalid IS DISTINCT FROM 1) AS no_fix,
       count(*) FILTER (speed IS NULL OR isnan(speed) OR speed < 0 OR speed > 200) AS bad_speed,
       count(*) FILTER (heading IS NULL OR heading NOT BETWEEN 0 AND 359) AS bad_heading,
       count(*) FILTER (coalesce(for_hire_light, 2) NOT IN (0, 1)
                        OR coalesce(engine_acc, 2) NOT IN (0, 1)) AS bad_flags,
       count(*) - any_value(n) AS repeats
FROM checked JOIN unique_rows ON ping_date = date_time::DATE
GROUP BY ping_date
