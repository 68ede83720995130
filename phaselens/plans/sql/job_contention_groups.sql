WITH RECURSIVE links AS (
    SELECT DISTINCT a, unnest(known_jobs) AS b
    FROM (SELECT unnest(known_jobs) AS a, known_jobs FROM timed_phases WHERE duration >= 100000)
), labels(job_id, group_id) USING KEY (job_id) AS (
    SELECT DISTINCT job_id, job_id FROM stored_phases, unnest(known_jobs) j(job_id) WHERE state = 'active'
    UNION ALL
    SELECT b, min(offered.group_id)
    FROM labels offered JOIN links ON a = offered.job_id JOIN recurring.labels held ON held.job_id = b
    WHERE offered.group_id < held.group_id GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
