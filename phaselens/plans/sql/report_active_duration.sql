WITH keyed_values(k, v) AS (SELECT 0, duration FROM text_phases WHERE state = 'active' UNION ALL SELECT 0, NULL),
edges AS (FROM duration_edges), {histogram}, {statistics}, {profile}
SELECT * EXCLUDE (k), (SELECT count(*) FROM text_phases) AS n_total FROM profile
