WITH runs AS (
    SELECT DISTINCT job_id, nodes, epoch_us(started_at) AS first_us,
           coalesce(epoch_us(ended_at), 9223372036854775807) AS after_us
    FROM batch_jobs
)
SELECT start_us, end_us, count(job_id) AS running_jobs, coalesce(sum(nodes), 0)::BIGINT AS running_nodes
FROM (SELECT DISTINCT start_us, end_us FROM stored_phases WHERE state = 'idle')
LEFT JOIN runs ON first_us <= start_us AND after_us > start_us
GROUP BY start_us, end_us
