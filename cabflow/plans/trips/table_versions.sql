-- What each table holds in each of four versions.
-- uses: version_rows
SELECT version, table_name, count(trip_date) AS stored_rows, count(DISTINCT id) AS vehicles,
       count(DISTINCT trip_date) AS days, coalesce(sum(value), 0) AS total,
       version = 4 AS is_current
FROM (SELECT version, unnest(['trip_point', 'od_occupied', 'speed_acc']) AS table_name
      FROM unnest([1, 2, 3, 4]) AS versions(version))
LEFT JOIN version_rows USING (version, table_name)
GROUP BY version, table_name
