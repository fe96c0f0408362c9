-- uses: pickup_scatter AS scatter, density_labels
WITH RECURSIVE members AS (
    SELECT *, printf('%02d-%03d', hour, cluster) AS zone FROM density_labels WHERE cluster >= 0
), touching AS (
    SELECT DISTINCT a.partition_month, a.zone, b.zone AS other
    FROM members a JOIN members b ON b.partition_month = a.partition_month AND b.hour = a.hour + 1
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 150 * 150
), both_ways AS (
    FROM touching UNION SELECT partition_month, other, zone FROM touching
), chained (partition_month, zone, seed) AS (
    SELECT partition_month, zone, zone FROM members
    UNION
    SELECT partition_month, other, seed FROM chained JOIN both_ways USING (partition_month, zone)
), hours AS (
    SELECT partition_month, spot_id, hour, count(DISTINCT zone) AS zones, count(*) AS n
    FROM members
    JOIN (SELECT partition_month, zone, min(seed) AS spot_id FROM chained GROUP BY ALL)
        USING (partition_month, zone)
    GROUP BY ALL
)
SELECT partition_month, spot_id, min(hour) AS first_hour, max(hour) AS last_hour,
       sum(zones)::INT AS clusters, sum(n)::BIGINT AS points,
       first(hour ORDER BY n DESC, hour) AS peak_hour
FROM hours
GROUP BY ALL
