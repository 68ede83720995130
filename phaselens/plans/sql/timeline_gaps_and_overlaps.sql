WITH covered AS (
    SELECT *, max(end_us) OVER (ORDER BY start_us, end_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS covered_until
    FROM (SELECT DISTINCT start_us, end_us FROM phases WHERE end_us > start_us)
)
SELECT *, if(start_us > covered_until, 'gap', 'overlap') AS kind,
       if(kind = 'gap', start_us - covered_until, least(end_us, covered_until) - start_us) AS length_us
FROM covered WHERE start_us != covered_until
