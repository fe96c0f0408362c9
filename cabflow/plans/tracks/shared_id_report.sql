-- uses: step_metrics
SELECT id, count(*) AS total_steps, count(*) FILTER (impossible) AS impossible_steps,
       (count(DISTINCT trip_date) FILTER (impossible))::INT AS days_affected,
       impossible_steps / total_steps AS impossible_share,
       10 * impossible_steps > total_steps AS suspected
FROM (SELECT *, distance > 1 AND (duration = 0 OR speed > 200) AS impossible FROM step_metrics)
GROUP BY id
