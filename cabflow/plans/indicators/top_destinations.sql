SELECT origin_province, origin_district, origin_hour,
       row_number() OVER (
           pickup ORDER BY count(*) DESC, destination_province, destination_district)::INT AS place,
       destination_province, destination_district, count(*) AS rides,
       count(*) / sum(count(*)) OVER pickup AS share
FROM od_archive
WHERE origin_province <> '' AND destination_province <> ''
GROUP BY origin_province, origin_district, origin_hour, destination_province, destination_district
WINDOW pickup AS (PARTITION BY origin_province, origin_district, origin_hour)
QUALIFY place <= 3
