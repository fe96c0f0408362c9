-- uses: stay_hours
SELECT *, CASE WHEN total_time <= 15 THEN '<=15' WHEN total_time <= 200 THEN '15-200' ELSE '>200' END
           AS band,
       concat_ws('/', partition_month, band, hour) AS grp, 100 AS eps,
       CASE band WHEN '<=15' THEN 30 WHEN '15-200' THEN 130 ELSE 300 END AS min_samples
FROM stay_hours
WHERE province = 'Velmora'
