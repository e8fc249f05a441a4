WITH lines AS ({{topic_records}}) {{messages}}
