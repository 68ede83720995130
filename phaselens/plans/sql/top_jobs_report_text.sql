WITH trace AS (FROM text_phases), {job_times}
SELECT 1::BIGINT AS line_no, 'Jobs with the most access time, in microseconds' AS line
UNION ALL
SELECT rank + 1, rank || '. job ' || job_id || ': ' || total_duration
FROM (SELECT row_number() OVER (ORDER BY total_duration DESC, job_id) AS rank, * FROM job_times QUALIFY rank <= 10)
