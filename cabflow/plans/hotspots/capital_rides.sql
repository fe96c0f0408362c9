-- The rides between two districts that start or end in the capital.
SELECT * FROM od_archive
WHERE 'Velmora' IN (origin_province, destination_province) AND origin_district <> destination_district
