-- DBSCAN by its definition, comparing all positions of a group. The input table "scatter" has a
-- group "grp", lat, lon, eps and min_samples; its rows come back with their role and cluster.
WITH RECURSIVE spots AS (
    SELECT grp, lat, lon, eps, min_samples, count(*) AS n, 6378137 * radians(lon) AS x,
           6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y,
           row_number() OVER (ORDER BY grp, lat, lon) AS spot
    FROM scatter
    WHERE abs(lat) < 90
    GROUP BY grp, lat, lon, eps, min_samples
), neighbours AS (
    SELECT a.spot, b.spot AS other, b.n, a.min_samples
    FROM spots a JOIN spots b USING (grp)
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= a.eps * a.eps
), cores AS (
    SELECT spot FROM neighbours GROUP BY spot, min_samples HAVING sum(n) >= min_samples
), links AS (
    SELECT spot, other FROM neighbours WHERE spot IN (FROM cores) AND other IN (FROM cores)
), reached (spot, seed) AS (
    SELECT spot, spot FROM links GROUP BY spot HAVING min(other) = spot
    UNION
    SELECT other, seed FROM reached JOIN links USING (spot) WHERE other > seed
), numbered AS (
    SELECT spot AS other, dense_rank() OVER (PARTITION BY grp ORDER BY min(seed)) - 1 AS number
    FROM reached JOIN spots USING (spot)
    GROUP BY grp, spot
), labels AS (
    SELECT spot, coalesce(min(number), -1)::INT AS cluster
    FROM neighbours LEFT JOIN numbered USING (other)
    GROUP BY spot
)
SELECT scatter.*, x, y, cluster,
       CASE WHEN spot IN (FROM cores) THEN 'core' WHEN cluster >= 0 THEN 'border' ELSE 'noise' END
           AS role,
       max(cluster) OVER (PARTITION BY grp) + 1 AS clusters,
       count(DISTINCT cluster) OVER (PARTITION BY grp) AS labels
FROM scatter JOIN spots USING (grp, lat, lon) JOIN labels USING (spot)
