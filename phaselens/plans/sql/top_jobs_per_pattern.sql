WITH totals AS (
    SELECT pattern, job_id, sum(duration)::BIGINT AS total_duration
    FROM measured_phases, unnest(known_patterns) p(pattern), unnest(known_jobs) j(job_id)
    WHERE state = 'active' GROUP BY ALL
)
SELECT pattern, job_id, (dense_rank() OVER (PARTITION BY pattern ORDER BY total_duration DESC))::INT AS rank,
       total_duration, count(*) OVER (PARTITION BY pattern, total_duration) > 1 AS is_tie
FROM totals QUALIFY rank <= 10
