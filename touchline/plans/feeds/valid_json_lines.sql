SELECT feed, file_name, line_no, line_text FROM ({{file_messages}}) WHERE message IS NOT NULL
