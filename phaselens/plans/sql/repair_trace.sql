WITH cleaned AS (
    SELECT start_us, end_us, if(state = 'idle', [-1], list_sort(known_patterns)) AS pattern_ids,
           if(state = 'idle', 0, len(known_patterns))::INT AS npatterns,
           if(state = 'idle', [-1], list_sort(known_jobs)) AS job_ids,
           if(state = 'idle', 0, len(known_jobs))::INT AS njobs,
           list_sort(list_distinct(coalesce(days, []))) AS labels
    FROM stored_phases WHERE end_us >= start_us
)
SELECT start_us, end_us, end_us - start_us AS duration, array_to_string(pattern_ids, ',') AS patterns, npatterns,
       array_to_string(job_ids, ',') AS jobs, njobs, array_to_string(labels, ',') AS days, len(labels)::INT AS ndays,
       count(*) OVER same_key AS source_rows
FROM cleaned WINDOW same_key AS (PARTITION BY start_us, end_us)
QUALIFY row_number() OVER (same_key ORDER BY (njobs, npatterns, job_ids, pattern_ids, labels) DESC) = 1
