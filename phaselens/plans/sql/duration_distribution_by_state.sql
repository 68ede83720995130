WITH keyed_values(k, v) AS (SELECT state, duration FROM measured_phases),
edges AS (FROM duration_edges), {histogram}, {statistics}, {profile}
SELECT * RENAME (k AS state) FROM profile
