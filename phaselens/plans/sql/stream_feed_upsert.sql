SELECT start_us, end_us, change_id, duration,
       array_to_string(list_filter(patterns, lambda x: x IS NOT NULL), ',') AS patterns,
       array_to_string(list_filter(jobs, lambda x: x IS NOT NULL), ',') AS jobs
FROM winning_changes WHERE op = 'upsert'
