WITH days AS (
    SELECT trip_date, sum(copies) AS n_read, count(*) AS n_left,
           count(*) > count(DISTINCT trip_sequence) AS conflict
    FROM (SELECT *, count(*) AS copies FROM trip_archive GROUP BY ALL)
    GROUP BY id, trip_date
)
SELECT trip_date, sum(n_read)::BIGINT AS rows_read, sum(n_read - n_left)::BIGINT AS repeats_removed,
       sum(if(conflict, 0, n_left))::BIGINT AS rows_clean,
       sum(if(conflict, n_left, 0))::BIGINT AS rows_quarantined,
       count(*) FILTER (conflict) AS vehicles_in_conflict
FROM days
GROUP BY trip_date
