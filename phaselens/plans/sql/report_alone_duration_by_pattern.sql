WITH keyed_values(k, v) AS (SELECT patterns[1], duration FROM text_phases WHERE npatterns = 1 AND len(patterns) = 1),
edges AS (FROM duration_edges), {histogram}, {statistics}, {profile}
SELECT * RENAME (k AS pattern) FROM profile
