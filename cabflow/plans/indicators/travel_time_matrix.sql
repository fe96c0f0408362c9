-- uses: located_rides
SELECT origin_province, origin_district, destination_province, destination_district, origin_hour,
       count(*) AS rides, median(total_time) AS median_minutes,
       quantile_cont(total_time, 0.9) AS p90_minutes, median(total_distance) AS median_km
FROM located_rides
WHERE origin_province <> '' AND destination_province <> '' AND total_time <> 0 AND overall_speed <= 200
GROUP BY ALL
