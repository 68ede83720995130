WITH trace AS (FROM stored_phases), {pattern_times}
FROM pattern_times
