SELECT job_id, sum(if(k = 1, duration, 0))::BIGINT AS solo_duration,
       sum(if(k > 1, duration, 0))::BIGINT AS shared_duration,
       sum(duration / k) AS fair_duration, max(k)::INT AS peak_jobs
FROM (SELECT unnest(known_jobs) AS job_id, len(known_jobs) AS k, duration FROM timed_phases) GROUP BY job_id
