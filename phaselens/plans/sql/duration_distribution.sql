WITH keyed_values(k, v) AS (SELECT 0, duration FROM phases UNION ALL SELECT 0, NULL),
edges AS (FROM duration_edges), {histogram}, {statistics}, {profile}
SELECT * EXCLUDE (k) FROM profile
