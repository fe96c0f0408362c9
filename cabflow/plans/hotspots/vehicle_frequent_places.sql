-- uses: vehicle_stay_scatter AS scatter, density_labels
SELECT grp AS id, cluster, count(*) AS stays, count(DISTINCT trip_date)::INT AS days,
       sum(total_time) AS minutes, avg(lat) AS lat, avg(lon) AS lon
FROM density_labels
WHERE cluster >= 0
GROUP BY grp, cluster
