-- The first and the last point of every readable move.
-- uses: parsed_trips
SELECT unnest([points[1], points[-1]], recursive := true)
FROM parsed_trips
WHERE mobility_type = 'MOVE' AND points IS NOT NULL
