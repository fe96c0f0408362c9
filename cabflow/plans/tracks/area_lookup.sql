-- The area of each distinct lat and lon in the input table "places".
WITH edges AS (
    SELECT region_idx, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT region_idx, unnest(rings) AS ring FROM admin_areas)
), strips AS (
    SELECT *, unnest(generate_series(floor(least(a.lat, b.lat) * 2000)::BIGINT,
                                     floor(greatest(a.lat, b.lat) * 2000)::BIGINT)) AS strip
    FROM edges
), spots AS (
    SELECT DISTINCT lat, lon FROM places
), containing AS (
    SELECT lat, lon, region_idx
    FROM spots JOIN strips ON strip = floor(lat * 2000)
    GROUP BY lat, lon, region_idx
    HAVING count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
               AND lon < a.lon + (b.lon - a.lon) * (lat - a.lat) / (b.lat - a.lat)) % 2 = 1
       AND count(*) FILTER ((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
               AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
               AND lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)) = 0
), lowest AS (
    SELECT lat, lon, min(region_idx) AS region_idx
    FROM spots LEFT JOIN containing USING (lat, lon)
    GROUP BY lat, lon
)
SELECT lat, lon, region_idx, if(region_idx IS NULL, '', sub_district) AS sub_district,
       coalesce(district, '') AS district, coalesce(province, '') AS province
FROM lowest LEFT JOIN admin_areas USING (region_idx)
