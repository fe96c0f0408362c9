-- uses: ride_places AS places, area_lookup
SELECT id, trip_date, trip_sequence,
       hour(points[1].time::TIME)::INT AS origin_hour, o.lat AS origin_lat, o.lon AS origin_lon,
       o.sub_district AS origin_sub_district, o.district AS origin_district,
       o.province AS origin_province,
       hour(points[-1].time::TIME)::INT AS destination_hour,
       d.lat AS destination_lat, d.lon AS destination_lon,
       d.sub_district AS destination_sub_district, d.district AS destination_district,
       d.province AS destination_province,
       partition_month, total_distance, total_time, overall_speed
FROM parsed_trips
JOIN area_lookup o ON o.lat = points[1].lat AND o.lon = points[1].lon
JOIN area_lookup d ON d.lat = points[-1].lat AND d.lon = points[-1].lon
WHERE mobility_type = 'MOVE' AND passenger = 1 AND total_distance > 0 AND total_points > 2
