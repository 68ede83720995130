SELECT * EXCLUDE (ids) FROM flat_phases WHERE list_contains(ids, -1)
