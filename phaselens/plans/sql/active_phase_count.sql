SELECT count(*) FILTER (state = 'active') AS n, count(*) AS n_total FROM stored_phases
