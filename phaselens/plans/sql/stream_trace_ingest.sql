SELECT file_name, count(state) AS n_phases, count(*) FILTER (state = 'idle') AS n_idle,
       coalesce(sum(duration), 0)::BIGINT AS total_duration, count(*) FILTER (kind != 'phase') AS n_rejected
FROM classified_lines LEFT JOIN text_phases USING (file_name, line_no)
WHERE kind NOT IN ('blank', 'header') GROUP BY file_name
