WITH keyed_values(k, v) AS (SELECT 0, njobs FROM text_phases WHERE state = 'active' UNION ALL SELECT 0, NULL),
edges AS (SELECT [0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 1000, 100000] AS e), {histogram}, {statistics}, {profile}
SELECT * EXCLUDE (k) FROM profile
