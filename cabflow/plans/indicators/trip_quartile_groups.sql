-- uses: ordinary_move_values
SELECT partition_month, measure,
       CASE WHEN v < a - 1e-9 THEN 'Group1' WHEN v < b - 1e-9 THEN 'Group2'
            WHEN v < c - 1e-9 THEN 'Group3' ELSE 'Group4' END AS value_group,
       trip_type, count(*) AS trips, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM ordinary_move_values
GROUP BY ALL
