WITH members AS (SELECT unnest(known_jobs) AS job_id, known_patterns, duration FROM timed_phases),
times AS (SELECT job_id, pattern, sum(duration) AS time FROM members, unnest(known_patterns) p(pattern) GROUP BY ALL)
SELECT job_id, count(*)::INT AS n_patterns, first(pattern ORDER BY time DESC, pattern) AS top_pattern,
       max(time)::BIGINT AS top_duration, 100 * max(time) / total AS pct_top
FROM times JOIN (SELECT job_id, sum(duration) AS total FROM members GROUP BY job_id) USING (job_id)
GROUP BY job_id, total
