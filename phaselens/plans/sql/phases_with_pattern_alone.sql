SELECT * EXCLUDE (ids) FROM flat_phases WHERE ids = [1]
