WITH touched AS (
    SELECT start_us, end_us, njobs,
           unnest(range(epoch_us(date_trunc('minute', started)) - 240000000, end_us, 60000000)) AS window_start_us
    FROM stored_phases WHERE state = 'active' AND end_us > start_us AND njobs > 0
), windows AS (
    SELECT window_start_us,
           sum(njobs * (least(end_us, window_start_us + 300000000) - greatest(start_us, window_start_us))) AS job_time
    FROM touched GROUP BY window_start_us
)
SELECT (row_number() OVER (ORDER BY job_time DESC, window_start_us))::INT AS rank, window_start_us,
       job_time::BIGINT AS job_time_us, job_time / 300000000 AS mean_jobs
FROM windows QUALIFY rank <= 20
