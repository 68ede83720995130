SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'short') AS n_short, count(*) FILTER (kind = 'bad_number') AS n_bad_number,
       count(*) FILTER (kind = 'phase') AS n_phases,
       min(line_no) FILTER (kind IN ('short', 'bad_number')) AS first_bad_line,
       min(start_us) AS first_start_us, max(end_us) AS last_end_us
FROM classified_lines LEFT JOIN text_phases USING (file_name, line_no)
GROUP BY file_name
