WITH directed AS (
    SELECT *, list_has_any(patterns, (SELECT list(pattern_id) FROM io_patterns WHERE direction = 'read')) AS reads,
              list_has_any(patterns, (SELECT list(pattern_id) FROM io_patterns WHERE direction = 'write')) AS writes
    FROM timed_phases
)
SELECT date_trunc('month', started)::DATE AS month,
       CASE WHEN reads AND writes THEN 'both' WHEN reads THEN 'read_only' WHEN writes THEN 'write_only'
            ELSE 'neither' END AS mix,
       count(*) AS n_phases, sum(duration)::BIGINT AS total_duration,
       100 * sum(duration) / sum(sum(duration)) OVER (PARTITION BY month) AS pct_time
FROM directed GROUP BY month, mix
