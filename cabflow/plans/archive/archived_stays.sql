-- The readable stays with their centroid.
-- uses: parsed_trips
SELECT *, points[1].lat AS lat, points[1].lon AS lon
FROM parsed_trips
WHERE mobility_type = 'STAY' AND points IS NOT NULL
