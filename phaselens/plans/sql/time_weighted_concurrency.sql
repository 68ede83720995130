SELECT njobs, count(*) AS n_phases, sum(duration)::BIGINT AS total_duration,
       100 * sum(duration) / sum(sum(duration)) OVER () AS pct_time,
       100 * sum(sum(duration)) OVER (ORDER BY njobs DESC) / sum(sum(duration)) OVER () AS pct_at_least
FROM timed_phases WHERE njobs IS NOT NULL GROUP BY njobs
