WITH runs AS (
    SELECT DISTINCT job_id, epoch_us(started_at) AS began, epoch_us(ended_at) AS ended
    FROM batch_jobs WHERE ended_at > started_at
), met AS (
    SELECT job_id, least(end_us, ended) - greatest(start_us, began) AS overlap,
           list_contains(known_jobs, job_id)::INT AS listed, len(known_jobs) AS n_jobs
    FROM runs JOIN stored_phases ON start_us < ended AND end_us > began
    WHERE state = 'active' AND end_us > start_us
)
SELECT job_id, ended - began AS run_us, count(overlap) AS n_phases,
       coalesce(sum(overlap * listed), 0)::BIGINT AS own_us,
       coalesce(sum(overlap * (n_jobs - listed)), 0)::BIGINT AS other_job_us, other_job_us / run_us AS mean_other_jobs
FROM runs LEFT JOIN met USING (job_id) GROUP BY job_id, began, ended
