WITH sides AS (SELECT false AS is_new, * FROM phases UNION ALL BY NAME SELECT true AS is_new, * FROM merged_phases)
SELECT job_id, coalesce(sum(duration) FILTER (NOT is_new), 0)::BIGINT AS old_total,
       coalesce(sum(duration) FILTER (is_new), 0)::BIGINT AS new_total, new_total - old_total AS delta
FROM (SELECT is_new, duration, unnest(jobs) AS job_id FROM sides WHERE list_contains(patterns, -1) IS NOT true)
WHERE job_id IS NOT NULL GROUP BY job_id HAVING delta != 0
