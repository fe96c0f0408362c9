-- uses: speed_points
WITH ordinary AS (
    SELECT *, quantile_cont(speed, 0.25) OVER day AS q1, quantile_cont(speed, 0.75) OVER day AS q3
    FROM speed_points
    WINDOW day AS (PARTITION BY trip_date)
    QUALIFY speed > q1 - 1.5 * (q3 - q1) + 1e-9 AND speed < q3 + 1.5 * (q3 - q1) - 1e-9
)
SELECT trip_date, hour, lat, lon, speed,
       quantile_cont(speed, 0.95) OVER (PARTITION BY trip_date) AS threshold
FROM ordinary
QUALIFY speed > threshold + 1e-9
