WITH flows AS (
    SELECT partition_month,
           CASE WHEN grouping(origin_district) = 1 THEN 'province'
                WHEN grouping(origin_sub_district) = 1 THEN 'district' ELSE 'sub_district' END AS level,
           origin_province, origin_district, origin_sub_district,
           destination_province, destination_district, destination_sub_district,
           count(*) AS rides, count(DISTINCT id) AS vehicles
    FROM od_archive
    GROUP BY partition_month, origin_province, destination_province,
        ROLLUP ((origin_district, destination_district), (origin_sub_district, destination_sub_district))
)
SELECT f.*, coalesce(b.rides, 0) AS return_rides
FROM flows f
LEFT JOIN flows b ON b.partition_month = f.partition_month AND b.level = f.level
    AND b.origin_province = f.destination_province AND b.destination_province = f.origin_province
    AND b.origin_district IS NOT DISTINCT FROM f.destination_district
    AND b.destination_district IS NOT DISTINCT FROM f.origin_district
    AND b.origin_sub_district IS NOT DISTINCT FROM f.destination_sub_district
    AND b.destination_sub_district IS NOT DISTINCT FROM f.origin_sub_district
