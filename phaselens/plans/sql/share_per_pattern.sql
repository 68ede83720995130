WITH trace AS (FROM stored_phases), {pattern_times}
SELECT pattern, (alone_duration + concurrent_duration) / nullif(active_duration, 0) * 100 AS pct_total
FROM pattern_times
