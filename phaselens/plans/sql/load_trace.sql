SELECT * EXCLUDE (state, exported) REPLACE (
    array_to_string(patterns, ',') AS patterns, array_to_string(jobs, ',') AS jobs, array_to_string(days, ',') AS days)
FROM text_phases
