-- uses: speed_points
WITH ordinary AS (
    SELECT *, quantile_cont(acc, 0.25) OVER day AS q1, quantile_cont(acc, 0.75) OVER day AS q3
    FROM speed_points
    WINDOW day AS (PARTITION BY trip_date)
    QUALIFY acc > q1 - 1.5 * (q3 - q1) + 1e-9 AND acc < q3 + 1.5 * (q3 - q1) - 1e-9
)
SELECT trip_date, hour, lat, lon, acc,
       CASE WHEN acc < quantile_cont(acc, 0.05) OVER (PARTITION BY trip_date) - 1e-9 THEN 'low'
            WHEN acc > quantile_cont(acc, 0.95) OVER (PARTITION BY trip_date) + 1e-9 THEN 'high'
       END AS tail
FROM ordinary
QUALIFY tail IS NOT NULL
