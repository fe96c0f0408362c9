-- One report per vehicle and second.
SELECT vehicle_id, date_time, count(*) FILTER (engine_acc = 1) > 0 AS running,
       count(*) FILTER (engine_acc = 1 AND speed = 0) > 0 AS idling
FROM probe_data
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id, date_time
