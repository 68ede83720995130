SELECT start_us, end_us, njobs FROM phases
