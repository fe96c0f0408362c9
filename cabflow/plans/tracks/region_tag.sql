-- uses: positioned_pings AS places, area_lookup
SELECT vehicle_id, date_time, lat, lon, region_idx, sub_district, district, province
FROM places JOIN area_lookup USING (lat, lon)
