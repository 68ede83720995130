SELECT array_to_string(list_sort(list_distinct(timed_phases.patterns)), ',') AS patterns, count(*) AS n_phases,
       sum(duration)::BIGINT AS total_duration, 100 * sum(duration) / sum(sum(duration)) OVER () AS pct_time,
       dense_rank() OVER (ORDER BY sum(duration) DESC) AS rank
FROM timed_phases GROUP BY 1
