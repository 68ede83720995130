SELECT DISTINCT search_id, start_us, end_us
FROM stored_phases JOIN pattern_searches ON list_has_all(patterns, list_distinct(targets))
WHERE duration >= 1000000 AND list_count(targets) > 0
