-- Each measure of each usable move that lies inside its month's fence, with the quartiles.
WITH measured AS (
    SELECT partition_month, if(passenger = 1, 'Busy', 'Vacant') AS trip_type,
           unnest(['distance', 'duration', 'speed']) AS measure,
           unnest([total_distance, total_time, overall_speed]) AS v
    FROM trip_archive
    WHERE mobility_type = 'MOVE' AND total_points > 2
), quartiles AS (
    SELECT partition_month, measure, quantile_cont(v, 0.25) AS a, quantile_cont(v, 0.5) AS b,
           quantile_cont(v, 0.75) AS c, c + 1.5 * (c - a) AS fence
    FROM measured
    GROUP BY partition_month, measure
)
SELECT * FROM measured JOIN quartiles USING (partition_month, measure)
WHERE v > a - 1.5 * (c - a) + 1e-9 AND v < fence - 1e-9
