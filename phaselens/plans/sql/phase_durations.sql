SELECT start_us, end_us, duration FROM phases
