SELECT * EXCLUDE (ids) FROM flat_phases WHERE list_has_all(ids, [1, 2, 3, 4])
