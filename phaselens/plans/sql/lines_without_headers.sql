SELECT file_name, line_no, line FROM classified_lines WHERE kind != 'header'
