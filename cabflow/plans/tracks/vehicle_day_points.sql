-- uses: track_pings
SELECT * EXCLUDE (date_time) FROM track_pings
