WITH trace AS (FROM text_phases), {pattern_times}
SELECT (row_number() OVER (ORDER BY time DESC))::INT AS rank, string_agg(pattern, ',' ORDER BY pattern) AS patterns,
       count(*) > 1 AS is_tie, time / nullif(active_duration, 0) * 100 AS pct_total
FROM (SELECT *, alone_duration + concurrent_duration AS time FROM pattern_times)
GROUP BY time, active_duration QUALIFY rank <= 10
