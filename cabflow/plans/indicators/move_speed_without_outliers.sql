-- uses: move_steps
WITH judged AS (
    SELECT *, quantile_cont(speed, 0.25) OVER own AS q1, quantile_cont(speed, 0.75) OVER own AS q3,
           speed > q1 - 1.5 * (q3 - q1) + 1e-9 AND speed < q3 + 1.5 * (q3 - q1) - 1e-9 AS kept
    FROM move_steps
    WINDOW own AS (PARTITION BY move)
)
SELECT id, trip_date, trip_sequence, count(*)::INT AS total_steps,
       (count(*) FILTER (kept))::INT AS kept_steps, avg(speed) FILTER (kept) AS mean_speed
FROM judged
GROUP BY move, id, trip_date, trip_sequence
