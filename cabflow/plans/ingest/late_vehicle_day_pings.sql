-- The stored pings of the vehicle-days that late deliveries touch.
-- uses: judged_lines
SELECT *
FROM probe_data p
WHERE EXISTS (
    SELECT 1 FROM judged_lines l
    WHERE verdict = 'loaded' AND ends_with(file_name, '.late.csv')
      AND l.vehicle_id = p.vehicle_id AND l.date_time::DATE = p.date_time::DATE
)
