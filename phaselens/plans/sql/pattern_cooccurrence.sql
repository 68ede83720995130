WITH singles AS (
    SELECT pattern, sum(duration) AS time FROM timed_phases, unnest(known_patterns) p(pattern) GROUP BY pattern
), pairs AS (
    SELECT pattern_a, pattern_b, count(*) AS n_phases, sum(duration)::BIGINT AS shared_duration
    FROM timed_phases, unnest(known_patterns) a(pattern_a), unnest(known_patterns) b(pattern_b)
    WHERE pattern_a < pattern_b GROUP BY ALL
)
SELECT pairs.*, shared_duration / (a.time + b.time - shared_duration) AS jaccard,
       shared_duration::DOUBLE * (SELECT sum(duration) FROM timed_phases) / (a.time::DOUBLE * b.time) AS lift
FROM pairs JOIN singles a ON a.pattern = pattern_a JOIN singles b ON b.pattern = pattern_b
