WITH shares AS (
    SELECT date_trunc('week', started)::DATE AS week, pattern::INT AS pattern,
           sum(if(list_contains(patterns, pattern), duration, 0))::BIGINT AS total_duration,
           total_duration / sum(duration) * 100 AS pct_time
    FROM timed_phases, range(22) p(pattern) GROUP BY 1, 2
)
SELECT now.*, (dense_rank() OVER (PARTITION BY now.week ORDER BY now.total_duration DESC))::INT AS rank,
       earlier.pct_time AS previous_pct
FROM shares now LEFT JOIN shares earlier ON earlier.week = now.week - 7 AND earlier.pattern = now.pattern
