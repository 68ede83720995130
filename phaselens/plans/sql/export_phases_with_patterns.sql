SELECT start_us, end_us, exported AS line FROM text_phases WHERE list_has_all(patterns, [1, 2, 3, 4])
