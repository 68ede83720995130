WITH keyed_values(k, v) AS (SELECT state, duration FROM measured_phases), {statistics}
SELECT k AS state, q1, q3 FROM statistics
