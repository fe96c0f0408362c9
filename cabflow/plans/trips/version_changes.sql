-- The rows that each vehicle-day gains and loses from one version to the next.
-- uses: version_rows
WITH inherited AS (
    SELECT * REPLACE (version + 1 AS version) FROM version_rows WHERE version < 4
), differences AS (
    SELECT *, true AS is_new FROM (FROM version_rows EXCEPT ALL FROM inherited)
    UNION ALL SELECT *, false FROM (FROM inherited EXCEPT ALL FROM version_rows)
)
SELECT version, table_name, id, trip_date,
       count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS removed
FROM differences
GROUP BY version, table_name, id, trip_date
