SELECT partition_month, id, count(DISTINCT trip_date)::INT AS active_days,
       count(*) FILTER (state = 1) AS busy_trips, count(*) FILTER (state = 0) AS vacant_trips,
       coalesce(sum(total_distance) FILTER (state = 1), 0) AS busy_km,
       coalesce(sum(total_distance) FILTER (state = 0), 0) AS vacant_km,
       coalesce(sum(total_time) FILTER (state = 1), 0) AS busy_minutes,
       coalesce(sum(total_time) FILTER (state = 0), 0) AS vacant_minutes,
       coalesce(sum(total_time) FILTER (mobility_type = 'STAY'), 0) AS stay_minutes,
       busy_km / nullif(busy_km + vacant_km, 0) AS busy_share
FROM (SELECT *, if(mobility_type = 'MOVE' AND total_points > 2, passenger, NULL) AS state
      FROM trip_archive)
GROUP BY partition_month, id
