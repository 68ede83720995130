WITH keyed_values(k, v) AS (SELECT 0, duration FROM stored_phases WHERE state = 'idle' UNION ALL SELECT 0, NULL),
edges AS (FROM duration_edges), {histogram}, {statistics}, {profile}
SELECT * EXCLUDE (k), (SELECT count(*) FROM stored_phases) AS n_total FROM profile
