WITH keyed_values AS (
    SELECT struct_pack(pattern, mode := if(len(patterns) = 1, 'alone', 'concurrent')) AS k, duration AS v
    FROM measured_phases, unnest(known_patterns) p(pattern) WHERE state = 'active'
), {statistics}
SELECT k.pattern, k.mode, * EXCLUDE (k) FROM statistics
