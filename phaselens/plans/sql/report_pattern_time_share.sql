WITH trace AS (FROM text_phases), {pattern_times}
SELECT *, alone_duration / nullif(active_duration, 0) * 100 AS pct_alone,
       concurrent_duration / nullif(active_duration, 0) * 100 AS pct_concurrent
FROM pattern_times
