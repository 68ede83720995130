SELECT state, count(duration) AS n, min(duration) AS min_value, max(duration) AS max_value, avg(duration) AS mean
FROM (VALUES ('active'), ('idle')) AS states(state) LEFT JOIN measured_phases USING (state) GROUP BY state
