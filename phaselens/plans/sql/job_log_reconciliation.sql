WITH traced AS (SELECT unnest(known_jobs) AS job_id, start_us, end_us FROM stored_phases WHERE state = 'active'),
counted AS (
    SELECT job_id, count(submitted_at) > 0 AS is_logged, count(start_us) AS n_phases,
           count(*) FILTER (start_us < epoch_us(started_at) OR end_us > epoch_us(ended_at)) AS n_outside
    FROM traced FULL JOIN (SELECT DISTINCT * FROM batch_jobs WHERE job_id != -1) USING (job_id) GROUP BY job_id
)
SELECT job_id, CASE WHEN NOT is_logged THEN 'unlogged' WHEN n_phases = 0 THEN 'untraced'
                    WHEN n_outside > 0 THEN 'outside_run' ELSE 'ok' END AS status, n_phases, n_outside
FROM counted
