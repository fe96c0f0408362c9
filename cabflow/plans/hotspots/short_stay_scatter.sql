-- uses: stay_hours
SELECT *, concat_ws('/', partition_month, hour) AS grp, 100 AS eps, 30 AS min_samples
FROM stay_hours
WHERE province = 'Velmora' AND total_time < 15
