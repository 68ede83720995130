WITH keyed_values(k, v) AS (SELECT 0, npatterns FROM text_phases WHERE state = 'active' UNION ALL SELECT 0, NULL),
edges AS (SELECT range(23) AS e), {histogram}, {statistics}, {profile}
SELECT * EXCLUDE (k) FROM profile
