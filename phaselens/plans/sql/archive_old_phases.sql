WITH entries AS (
    SELECT end_us, duration, state AS kind, 0::BIGINT AS id FROM measured_phases
    UNION ALL
    SELECT end_us, duration, 'job', unnest(jobs) FROM measured_phases WHERE state = 'active'
    UNION ALL
    SELECT end_us, duration, if(len(patterns) = 1, 'pattern_alone', 'pattern_concurrent'), unnest(known_patterns)
    FROM measured_phases WHERE state = 'active'
)
SELECT kind, id, sum(if(end_us <= epoch_us(TIMESTAMP '2025-05-01'), duration, 0))::BIGINT AS archived_duration,
       sum(duration)::BIGINT - archived_duration AS live_duration, sum(duration)::BIGINT AS total_duration
FROM entries GROUP BY kind, id
