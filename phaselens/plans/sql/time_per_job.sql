SELECT job_id, sum(duration)::BIGINT AS total_duration
FROM measured_phases, unnest(jobs) j(job_id) WHERE state = 'active' GROUP BY job_id
