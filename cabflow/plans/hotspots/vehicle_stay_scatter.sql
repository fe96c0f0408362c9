-- uses: archived_stays
SELECT id AS grp, trip_date, total_time, lat, lon, 100 AS eps, 3 AS min_samples FROM archived_stays
