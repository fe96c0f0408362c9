-- uses: capital_rides
SELECT *, concat_ws('/', partition_month, layer, hour) AS grp, 100 AS eps, 40 AS min_samples
FROM (
    SELECT partition_month, unnest(['origin', 'destination']) AS layer,
           unnest([origin_hour, destination_hour]) AS hour,
           unnest([origin_lat, destination_lat]) AS lat, unnest([origin_lon, destination_lon]) AS lon
    FROM capital_rides
)
