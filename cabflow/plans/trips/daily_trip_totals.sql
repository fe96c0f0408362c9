-- uses: trip_episodes
WITH calendar AS (
    SELECT unnest(generate_series(min(date_time)::DATE, max(date_time)::DATE, INTERVAL 1 DAY))::DATE
               AS trip_date
    FROM probe_data
)
SELECT trip_date, count(DISTINCT id) AS vehicles, count(*) FILTER (mobility_type = 'STAY') AS stays,
       count(*) FILTER (mobility_type = 'MOVE') AS moves,
       coalesce(sum(total_points), 0)::BIGINT AS total_points,
       coalesce(sum(total_distance), 0) AS total_distance
FROM calendar LEFT JOIN trip_episodes USING (trip_date)
GROUP BY trip_date
