SELECT * EXCLUDE (ids) FROM flat_phases WHERE NOT list_contains(ids, -1)
