-- uses: stay_hours
SELECT *, concat_ws('/', partition_month, hour) AS grp, 1000 AS eps, 10 AS min_samples FROM stay_hours
