WITH keyed_values AS (SELECT unnest(jobs) AS k, duration AS v FROM measured_phases WHERE state = 'active'), {statistics}
SELECT * RENAME (k AS job_id) FROM statistics
