SELECT start_us, end_us, duration, npatterns, njobs, if(len(patterns) = 1, 'alone', 'concurrent') AS mode,
       array_to_string(list_sort(list_distinct(list_filter(patterns, lambda p: p != 1))), ',') AS other_patterns
FROM stored_phases WHERE list_contains(patterns, 1)
