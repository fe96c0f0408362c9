-- The archive without repeated rows, and without the vehicle-days whose versions disagree.
SELECT * FROM (SELECT DISTINCT * FROM trip_archive)
WINDOW vehicle_day AS (PARTITION BY id, trip_date)
QUALIFY count(*) OVER vehicle_day = count(DISTINCT trip_sequence) OVER vehicle_day
