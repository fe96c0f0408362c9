-- uses: located_rides
WITH RECURSIVE edges AS (
    SELECT [origin_province, origin_district, origin_sub_district] AS a,
           [destination_province, destination_district, destination_sub_district] AS b,
           median(total_time) AS direct_minutes
    FROM located_rides
    WHERE total_time > 0 AND overall_speed <= 200
      AND origin_sub_district <> '' AND destination_sub_district <> '' AND a <> b
    GROUP BY a, b
    HAVING count(*) >= 3
), paths (a, b, took) USING KEY (a, b) AS (
    FROM edges
    UNION ALL
    SELECT p.a, e.b, min(p.took + direct_minutes)
    FROM paths p
    JOIN edges e ON e.a = p.b AND e.b <> p.a
    LEFT JOIN recurring.paths known ON known.a = p.a AND known.b = e.b
    WHERE known.took IS NULL OR p.took + direct_minutes < known.took
    GROUP BY p.a, e.b
)
SELECT a[1] AS origin_province, a[2] AS origin_district, a[3] AS origin_sub_district,
       b[1] AS destination_province, b[2] AS destination_district, b[3] AS destination_sub_district,
       took AS minutes, direct_minutes
FROM paths LEFT JOIN edges USING (a, b)
