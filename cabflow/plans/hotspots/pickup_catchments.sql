-- uses: ride_metres
WITH RECURSIVE cells AS (
    SELECT floor(x0 / 250)::BIGINT AS x, floor(y0 / 250)::BIGINT AS y, count(*) AS pickups
    FROM ride_metres
    GROUP BY ALL
), pointers AS (
    SELECT c.x, c.y, n.x AS to_x, n.y AS to_y
    FROM cells c JOIN cells n ON n.x BETWEEN c.x - 1 AND c.x + 1 AND n.y BETWEEN c.y - 1 AND c.y + 1
    QUALIFY row_number() OVER (PARTITION BY c.x, c.y ORDER BY n.pickups DESC, n.x, n.y) = 1
), climbs (cell_x, cell_y, pickups, peak_x, peak_y, hops) AS (
    SELECT x, y, pickups, x, y, 0 FROM cells
    UNION ALL
    SELECT cell_x, cell_y, pickups, to_x, to_y, hops + 1
    FROM climbs JOIN pointers ON x = peak_x AND y = peak_y
    WHERE to_x <> x OR to_y <> y
)
SELECT *, sum(pickups) OVER (PARTITION BY peak_x, peak_y)::BIGINT AS catchment_pickups
FROM (SELECT * FROM climbs QUALIFY hops = max(hops) OVER (PARTITION BY cell_x, cell_y))
