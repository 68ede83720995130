WITH sliced AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY start_us, end_us, duration, state) - 1) // count(*) OVER () AS slice
    FROM measured_phases
)
SELECT slice::INT AS slice, count(*) AS n_phases, count(*) FILTER (state = 'idle') AS n_idle,
       min(start_us) AS first_start_us, sum(if(state = 'active', duration, 0))::BIGINT AS active_duration,
       sum(if(state = 'idle', duration, 0))::BIGINT AS idle_duration, median(duration::DOUBLE) AS median_duration
FROM sliced GROUP BY slice
