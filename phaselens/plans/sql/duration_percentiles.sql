WITH sorted AS (SELECT state, list(duration ORDER BY duration) AS durations FROM measured_phases GROUP BY state)
SELECT state, permille, len(durations) AS n, (n * permille + 999) // 1000 AS position, durations[position] AS duration
FROM sorted, unnest([1, 10, 50, 100, 250, 500, 750, 900, 950, 990, 999, 1000]) p(permille)
