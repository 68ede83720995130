SELECT state, (row_number() OVER (PARTITION BY state ORDER BY duration DESC, start_us, end_us))::INT AS rank,
       start_us, end_us, duration
FROM (SELECT DISTINCT state, start_us, end_us, duration FROM measured_phases) QUALIFY rank <= 100
