WITH stays AS (
    SELECT DISTINCT id, trip_date, start_time, end_time, province, district
    FROM trip_archive
    WHERE mobility_type = 'STAY' AND province <> '' AND start_time < end_time
), moments AS (
    SELECT trip_date, province, district, count(*) AS stays,
           count(*) FILTER (start_time <= peak_time AND peak_time < end_time) AS peak_stays, peak_time
    FROM (SELECT DISTINCT trip_date, province, district, start_time AS peak_time FROM stays)
    JOIN stays USING (trip_date, province, district)
    GROUP BY trip_date, province, district, peak_time
)
SELECT * FROM moments
QUALIFY row_number() OVER (
    PARTITION BY trip_date, province, district ORDER BY peak_stays DESC, peak_time) = 1
