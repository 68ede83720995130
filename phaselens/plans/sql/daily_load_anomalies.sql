WITH days AS (
    SELECT started::DATE AS day, count(*) AS n_phases,
           list(count(*)::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS history
    FROM stored_phases WHERE state = 'active' GROUP BY day
), centred AS (SELECT *, if(len(history) >= 5, list_median(history), NULL) AS baseline FROM days)
SELECT day, n_phases, baseline, list_median([abs(n - baseline) FOR n IN history]) AS spread,
       coalesce(abs(n_phases - baseline) > 5 * spread, false) AS is_anomaly
FROM centred
