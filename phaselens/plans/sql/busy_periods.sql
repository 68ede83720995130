WITH covered AS (
    SELECT *, max(end_us) OVER (ORDER BY start_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM stored_phases WHERE state = 'active' AND end_us > start_us
), numbered AS (
    SELECT *, count(*) FILTER (start_us > covered_until) OVER (ORDER BY start_us) AS period FROM covered
)
SELECT min(start_us) AS start_us, max(end_us) AS end_us, count(*) AS n_phases,
       list_unique(flatten(list(known_jobs)))::BIGINT AS n_jobs, max(njobs) AS peak_njobs
FROM numbered GROUP BY period
