-- uses: dropoff_scatter AS scatter, density_labels
SELECT partition_month, hour, lat, lon, cluster, 1 - cluster / clusters AS weight,
       printf('%02d-%03d', hour, cluster) AS feature_id
FROM density_labels
WHERE cluster >= 0
