SELECT start_us, end_us, first(COLUMNS(['file_name', 'line_no', 'duration']) ORDER BY file_name, line_no),
       count(*) AS copies, count(DISTINCT (duration, patterns, jobs)) > 1 AS conflict
FROM text_phases GROUP BY start_us, end_us
