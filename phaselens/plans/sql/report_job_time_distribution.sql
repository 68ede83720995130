WITH trace AS (FROM text_phases), {job_times},
keyed_values(k, v) AS (SELECT 0, total_duration FROM job_times UNION ALL SELECT 0, NULL),
edges AS (FROM duration_edges), {histogram}, {statistics}, {profile}
SELECT * EXCLUDE (k) FROM profile
