WITH rides AS (
    SELECT * FROM od_archive WHERE origin_province = 'Velmora' AND destination_province = 'Velmora'
)
SELECT partition_month, origin_district, destination_district, count(id) AS total_count,
       sum(count(id)) OVER (PARTITION BY partition_month, origin_district)::BIGINT AS origin_total,
       sum(count(id)) OVER (PARTITION BY partition_month, destination_district)::BIGINT
           AS destination_total
FROM (SELECT DISTINCT partition_month, origin_district FROM rides)
JOIN (SELECT DISTINCT partition_month, destination_district FROM rides) USING (partition_month)
LEFT JOIN rides USING (partition_month, origin_district, destination_district)
GROUP BY partition_month, origin_district, destination_district
