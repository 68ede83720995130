WITH states AS (
    SELECT start_us, end_us,
           unnest(if(bool_or(state = 'idle'), [-1], list_distinct(flatten(list(known_patterns))))) AS pattern
    FROM stored_phases WHERE end_us > start_us GROUP BY start_us, end_us
)
SELECT a.pattern AS from_pattern, b.pattern AS to_pattern, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.pattern) AS share
FROM states a JOIN states b ON b.start_us = a.end_us GROUP BY a.pattern, b.pattern
