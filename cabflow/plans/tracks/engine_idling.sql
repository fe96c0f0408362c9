-- uses: tracker_reports
WITH timed AS (
    SELECT *, date_time::DATE AS ping_date,
           least(180, date_diff('second', date_time, lead(date_time, 1, date_time) OVER day)) AS lasts
    FROM tracker_reports
    WINDOW day AS (PARTITION BY vehicle_id, date_time::DATE ORDER BY date_time)
)
SELECT vehicle_id, ping_date, sum(if(running, lasts, 0))::BIGINT AS running_seconds,
       sum(if(idling, lasts, 0))::BIGINT AS idle_seconds,
       idle_seconds / nullif(running_seconds, 0) AS idle_share
FROM timed
GROUP BY vehicle_id, ping_date
