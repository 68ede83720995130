WITH violations(rule, violations) AS (
    SELECT 'null_value', count(*) FROM phases
    WHERE NOT (duration IS NOT NULL AND npatterns IS NOT NULL AND njobs IS NOT NULL AND ndays IS NOT NULL AND coalesce(
        list_count(patterns) = len(patterns) AND list_count(jobs) = len(jobs) AND list_count(days) = len(days), false))
    UNION ALL SELECT 'negative_duration', count(*) FROM phases WHERE duration < 0
    UNION ALL SELECT 'duration_mismatch', count(*) FROM phases WHERE duration != end_us::HUGEINT - start_us
    UNION ALL SELECT 'pattern_count', count(*) FROM stored_phases WHERE state = 'active' AND npatterns != len(patterns)
    UNION ALL SELECT 'job_count', count(*) FROM stored_phases WHERE state = 'active' AND njobs != len(jobs)
    UNION ALL SELECT 'mixed_idle', count(*) FROM stored_phases WHERE state = 'idle' AND list_unique(patterns) > 1
    UNION ALL SELECT 'unknown_pattern', count(*) FROM stored_phases
              WHERE len(list_filter(patterns, lambda p: p NOT BETWEEN -1 AND 21)) > 0
    UNION ALL SELECT 'repeated_id', count(*) FROM stored_phases
              WHERE list_unique(patterns) < len(patterns) OR list_unique(jobs) < len(jobs)
    UNION ALL SELECT 'repeated_key', count(*)
              FROM (FROM phases QUALIFY count(*) OVER (PARTITION BY start_us, end_us) > 1)
)
SELECT *, (SELECT count(*) FROM phases) AS n_rows FROM violations
