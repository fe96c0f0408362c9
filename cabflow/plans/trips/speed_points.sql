-- uses: move_steps
SELECT id, trip_date, hour(b.time::TIME)::INT AS hour, b.lat AS lat, b.lon AS lon, speed,
       if(duration = 0, 0, (speed - speed_before) / (duration / 60) / 12960) AS acc, partition_month
FROM (SELECT *, lag(speed) OVER (PARTITION BY move ORDER BY step) AS speed_before FROM move_steps)
WHERE step > 1
