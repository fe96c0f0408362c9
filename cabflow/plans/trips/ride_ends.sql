-- uses: located_rides
SELECT * EXCLUDE (total_distance, total_time, overall_speed) FROM located_rides
