SELECT file_name, line_no, f[1] AS start_us, f[2] AS end_us, f[3] AS duration, f[4] AS patterns, f[5] AS npatterns,
       f[6] AS jobs, f[7] AS njobs, f[8] AS days, f[9] AS ndays
FROM classified_lines WHERE kind = 'phase'
