WITH trace AS (FROM text_phases), {job_times}
SELECT (row_number() OVER (ORDER BY total_duration DESC, job_id))::INT AS rank, * FROM job_times QUALIFY rank <= 10
