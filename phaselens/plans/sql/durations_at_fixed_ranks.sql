SELECT count(*) AS n, list(duration ORDER BY duration)[1000] AS thousandth_shortest,
       list(duration ORDER BY duration DESC)[1000] AS thousandth_longest
FROM measured_phases
