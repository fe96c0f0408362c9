-- uses: tracker_reports
WITH silences AS (
    SELECT vehicle_id, date_time AS gap_start,
           lead(date_time) OVER (PARTITION BY vehicle_id ORDER BY date_time) AS gap_end,
           if(running, 60, 180) AS expected_seconds
    FROM tracker_reports
)
SELECT *, date_diff('second', gap_start, gap_end) // expected_seconds - 1 AS missed_reports
FROM silences
WHERE date_diff('second', gap_start, gap_end) > 3 * expected_seconds
