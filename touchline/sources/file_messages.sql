WITH lines AS ({{file_lines}}) {{messages}}
