SELECT ['user', 'project', NULL, 'all'][grouping(project, user_name) + 1] AS level, project, user_name,
       count(*) AS n_jobs, coalesce(sum(total_duration), 0)::BIGINT AS total_duration
FROM positive_job_totals LEFT JOIN (SELECT DISTINCT * FROM batch_jobs) USING (job_id)
GROUP BY ROLLUP (project, user_name)
