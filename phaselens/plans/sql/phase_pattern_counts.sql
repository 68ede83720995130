SELECT start_us, end_us, npatterns FROM phases
