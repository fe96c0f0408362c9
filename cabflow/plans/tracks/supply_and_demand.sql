-- uses: track_steps AS places, area_lookup
SELECT province, district, trip_date, hour(date_time)::INT AS hour,
       count(DISTINCT id) FILTER (for_hire_light = 1) AS vacant_vehicles,
       count(*) FILTER (light_before = 1 AND for_hire_light IS DISTINCT FROM 1) AS pickups,
       count(*) FILTER (point_index > 1 AND light_before IS DISTINCT FROM 1
                        AND for_hire_light = 1) AS dropoffs,
       pickups / nullif(vacant_vehicles, 0) AS pickups_per_vacant
FROM places JOIN area_lookup USING (lat, lon)
WHERE region_idx IS NOT NULL
GROUP BY 1, 2, 3, 4
