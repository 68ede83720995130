SELECT state, median(duration::DOUBLE) AS median FROM measured_phases GROUP BY state
