SELECT epoch_us(date_trunc('hour', started)) AS hour_start_us, state, count(*) AS n_phases,
       sum(duration)::BIGINT AS total_duration, max(duration) AS max_duration
FROM (SELECT DISTINCT state, started, end_us, duration FROM measured_phases) GROUP BY 1, 2
