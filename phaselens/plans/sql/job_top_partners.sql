SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY shared_duration DESC, partner_id))::INT AS rank,
       partner_id, n_phases, shared_duration
FROM job_pairs QUALIFY rank <= 3
