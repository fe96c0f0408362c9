-- uses: located_rides
SELECT id, trip_date, trip_sequence, total_distance, median(total_distance) OVER pair AS usual_km,
       count(*) OVER pair AS group_rides, total_distance / usual_km AS detour_ratio
FROM located_rides
WHERE origin_province <> '' AND destination_province <> ''
  AND (origin_province <> destination_province OR origin_district <> destination_district
       OR origin_sub_district IS DISTINCT FROM destination_sub_district)
WINDOW pair AS (PARTITION BY origin_province, origin_district, origin_sub_district,
                             destination_province, destination_district, destination_sub_district)
QUALIFY group_rides >= 5 AND total_distance > 1.5 * usual_km + 1e-9
