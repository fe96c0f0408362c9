-- uses: capital_rides
SELECT partition_month, destination_hour AS hour, destination_lat AS lat, destination_lon AS lon,
       concat_ws('/', partition_month, hour) AS grp, 150 AS eps, 25 AS min_samples
FROM capital_rides
