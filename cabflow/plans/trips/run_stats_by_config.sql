SELECT total_date, executor_instances, executor_cores, executor_memory,
       max(input_record) AS input_record, max(output_record) AS output_record,
       max(process_time) AS process_time, executor_instances * executor_cores AS workers
FROM run_stats
SEMI JOIN (VALUES (2, 1, '4g'), (2, 2, '4g'), (3, 2, '4g'), (2, 4, '8g'), (3, 3, '6g'))
    AS chosen (executor_instances, executor_cores, executor_memory)
    USING (executor_instances, executor_cores, executor_memory)
GROUP BY 1, 2, 3, 4
