WITH keyed_values(k, v) AS (
    SELECT state, duration FROM measured_phases UNION ALL VALUES ('active', NULL), ('idle', NULL)
), edges AS (SELECT [1, 10, 100, 1e3, 1e4, 1e5, 1e6, 1e7, 6e7, 6e8, 36e8] AS e), {histogram}
SELECT * RENAME (k AS state, bucket_sum AS bucket_duration) FROM histogram
