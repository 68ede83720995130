SELECT * REPLACE (array_to_string(list_filter(patterns, lambda x: x IS NOT NULL), ',') AS patterns,
                  array_to_string(list_filter(jobs, lambda x: x IS NOT NULL), ',') AS jobs,
                  array_to_string(list_filter(days, lambda x: x IS NOT NULL), ',') AS days)
FROM merged_phases
