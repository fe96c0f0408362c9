WITH documents AS (
    SELECT feature_idx, if(json_valid(feature), feature, NULL)::JSON AS doc FROM area_features
), shapes AS (
    SELECT feature_idx AS region_idx, doc ->> '$.properties.ADM3_EN' AS sub_district,
           doc ->> '$.properties.ADM2_EN' AS district, doc ->> '$.properties.ADM1_EN' AS province,
           CASE doc ->> '$.geometry.type'
               WHEN 'Polygon' THEN try_cast(doc -> '$.geometry.coordinates' AS DOUBLE[][][])
               WHEN 'MultiPolygon'
                   THEN flatten(try_cast(doc -> '$.geometry.coordinates' AS DOUBLE[][][][]))
           END AS loops
    FROM documents
)
SELECT region_idx, sub_district, district, province,
       [[{'lon': p[1], 'lat': p[2]} FOR p IN ring] FOR ring IN loops] AS rings,
       list_min([p[1] FOR p IN flatten(loops)]) AS min_lon,
       list_min([p[2] FOR p IN flatten(loops)]) AS min_lat,
       list_max([p[1] FOR p IN flatten(loops)]) AS max_lon,
       list_max([p[2] FOR p IN flatten(loops)]) AS max_lat
FROM shapes
WHERE district IS NOT NULL AND province IS NOT NULL
  AND list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN loops])
