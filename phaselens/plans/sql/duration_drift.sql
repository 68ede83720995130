WITH sides AS (
    SELECT state, duration, false AS is_new FROM measured_phases
    UNION ALL SELECT state, duration, true FROM text_phases
), gaps AS (
    SELECT *, abs(count(*) FILTER (is_new) OVER so_far / count(*) FILTER (is_new) OVER whole
                  - count(*) FILTER (NOT is_new) OVER so_far / count(*) FILTER (NOT is_new) OVER whole) AS gap
    FROM sides WINDOW whole AS (PARTITION BY state), so_far AS (PARTITION BY state ORDER BY duration)
)
SELECT state, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new, max(gap) AS max_gap,
       median(duration::DOUBLE) FILTER (NOT is_new) AS median_old,
       median(duration::DOUBLE) FILTER (is_new) AS median_new
FROM gaps GROUP BY state HAVING n_old > 0 AND n_new > 0
