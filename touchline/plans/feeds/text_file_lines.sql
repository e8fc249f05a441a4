SELECT feed, line_text FROM ({{file_lines}})
