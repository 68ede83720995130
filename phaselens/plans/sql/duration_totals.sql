SELECT state, coalesce(sum(duration), 0)::BIGINT AS total
FROM (VALUES ('active'), ('idle')) AS states(state) LEFT JOIN measured_phases USING (state) GROUP BY state
