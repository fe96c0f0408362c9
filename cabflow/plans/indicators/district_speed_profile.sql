-- uses: speed_points AS places, area_lookup
WITH located AS (
    SELECT *, quantile_cont(speed, 0.85) OVER (PARTITION BY province, district) AS free_speed
    FROM places JOIN area_lookup USING (lat, lon)
    WHERE speed <= 200 AND region_idx IS NOT NULL
)
SELECT province, district, hour, count(*) AS points, median(speed) AS median_speed,
       quantile_cont(speed, 0.85) AS p85_speed, free_speed,
       median_speed / nullif(free_speed, 0) AS speed_ratio
FROM located
GROUP BY province, district, hour, free_speed
