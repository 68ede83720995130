WITH placed AS (
    SELECT start_us, file_name, line_no, strlen(line) + 1 AS size,
           sum(strlen(line) + 1) OVER (ORDER BY start_us, end_us, file_name, line_no) - strlen(line) - 1 AS place
    FROM text_phases JOIN phase_lines USING (file_name, line_no)
)
SELECT (place // 1000000)::BIGINT AS slice, count(*) AS n_phases, sum(size)::BIGINT AS n_bytes,
       min(start_us) AS first_start_us, max(start_us) AS last_start_us,
       arg_min(file_name, place) AS first_file_name, arg_min(line_no, place) AS first_line_no
FROM placed GROUP BY slice
