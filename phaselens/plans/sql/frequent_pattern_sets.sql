SELECT array_to_string(ids, ',') AS patterns, len(ids)::INT AS set_size, n_phases, support FROM frequent_sets
