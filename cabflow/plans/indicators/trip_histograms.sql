-- uses: ordinary_move_values
WITH edges AS (
    SELECT DISTINCT partition_month, measure, range(0, floor(fence + 1e-9)::INT, 2) AS edge
    FROM ordinary_move_values
), bins AS (
    SELECT partition_month, measure, unnest(edge[:-2]) AS low, edge[-1] AS last_edge FROM edges
)
SELECT partition_month, measure, trip_type, low::INT AS bin_start, count(*) AS trips
FROM ordinary_move_values JOIN bins USING (partition_month, measure)
WHERE v >= low - 1e-9 AND if(low + 2 = last_edge, v <= low + 2 + 1e-9, v < low + 2 - 1e-9)
GROUP BY ALL
