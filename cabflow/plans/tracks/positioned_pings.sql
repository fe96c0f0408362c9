SELECT * FROM probe_data WHERE isfinite(lat) AND isfinite(lon) AND lat <> 0 AND lon <> 0
