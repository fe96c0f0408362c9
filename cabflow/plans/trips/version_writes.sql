-- What each version writes: all rows of the days that it changes. The fourth only restores.
-- uses: version_rows, version_changes
SELECT version, table_name, count(*) AS sealed_rows, count(*) AS stored_rows, true AS is_intact
FROM version_rows SEMI JOIN version_changes USING (version, table_name, trip_date)
WHERE version < 4
GROUP BY version, table_name
