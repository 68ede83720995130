WITH events AS (
    SELECT *, start_us - lag(start_us) OVER (PARTITION BY job_id ORDER BY start_us) AS gap
    FROM (SELECT unnest(known_jobs) AS job_id, start_us, duration FROM stored_phases WHERE state = 'active')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY job_id ORDER BY start_us) AS session FROM events
)
SELECT job_id, min(start_us) AS first_start_us, max(start_us) AS last_start_us, count(*) AS n_phases,
       coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM numbered GROUP BY job_id, session
