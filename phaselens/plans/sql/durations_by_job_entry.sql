SELECT unnest(jobs) AS job_id, duration FROM measured_phases WHERE state = 'active'
