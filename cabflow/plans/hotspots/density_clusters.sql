-- uses: stay_scatter AS scatter, density_labels
SELECT partition_month, hour, id, trip_date, trip_sequence, lat, lon, role, cluster FROM density_labels
