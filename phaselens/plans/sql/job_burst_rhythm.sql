WITH intervals AS (
    SELECT DISTINCT unnest(known_jobs) AS job_id, start_us, end_us
    FROM stored_phases WHERE state = 'active' AND end_us > start_us
), covered AS (
    SELECT *, max(end_us) OVER (PARTITION BY job_id ORDER BY start_us, end_us
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM intervals
), numbered AS (
    SELECT *, count(*) FILTER (start_us - covered_until > 1000000) OVER (PARTITION BY job_id ORDER BY start_us) AS burst
    FROM covered
), bursts AS (
    SELECT job_id, max(end_us) - min(start_us) AS length,
           min(start_us) - lag(min(start_us)) OVER (PARTITION BY job_id ORDER BY burst) AS period
    FROM numbered GROUP BY job_id, burst
)
SELECT job_id, count(*) AS n_bursts, max(length) AS longest_burst_us, median(period::DOUBLE) AS median_period_us
FROM bursts GROUP BY job_id
