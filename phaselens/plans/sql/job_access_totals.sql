SELECT job_id, count(*) AS n_entries, sum(duration)::BIGINT AS total_duration,
       min(start_us) AS first_start_us, max(end_us) AS last_end_us
FROM measured_phases, unnest(jobs) j(job_id) WHERE state = 'active' GROUP BY job_id
