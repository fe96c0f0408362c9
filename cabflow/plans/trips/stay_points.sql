-- uses: stay_measures AS places, area_lookup
SELECT places.*, sub_district, district, province FROM places JOIN area_lookup USING (lat, lon)
