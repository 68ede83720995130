SELECT (row_number() OVER (ORDER BY count(*) DESC, job_id))::INT AS rank, job_id, count(*) AS n_entries
FROM measured_phases, unnest(jobs) j(job_id) WHERE state = 'active' GROUP BY job_id QUALIFY rank <= 10
