WITH solo AS (
    SELECT app, job_id, known_patterns, duration, sum(duration) OVER (PARTITION BY app) AS app_duration
    FROM timed_phases JOIN (SELECT DISTINCT job_id, app FROM batch_jobs WHERE app IS NOT NULL) ON known_jobs = [job_id]
)
SELECT app, pattern, count(DISTINCT job_id) AS n_jobs, sum(duration)::BIGINT AS total_duration,
       100 * sum(duration) / app_duration AS pct_time
FROM solo, unnest(known_patterns) p(pattern) GROUP BY app, pattern, app_duration
