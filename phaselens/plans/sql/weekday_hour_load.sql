SELECT weekday::INT AS weekday, hour::INT AS hour, count(start_us) AS n_phases,
       coalesce(sum(duration) FILTER (state = 'active'), 0)::BIGINT AS active_duration,
       coalesce(sum(duration) FILTER (state = 'idle'), 0)::BIGINT AS idle_duration,
       coalesce(list_unique(flatten(list(known_jobs) FILTER (state = 'active'))), 0)::BIGINT AS n_jobs
FROM (SELECT i // 24 + 1 AS weekday, i % 24 AS hour FROM range(168) r(i))
LEFT JOIN stored_phases ON isodow(started) = weekday AND hour(started) = hour
GROUP BY weekday, hour
