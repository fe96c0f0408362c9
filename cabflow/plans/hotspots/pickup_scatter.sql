-- uses: capital_rides
SELECT partition_month, origin_hour AS hour, origin_lat AS lat, origin_lon AS lon,
       concat_ws('/', partition_month, hour) AS grp, 150 AS eps, 25 AS min_samples
FROM capital_rides
