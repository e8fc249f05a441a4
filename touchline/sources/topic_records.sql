SELECT DISTINCT * FROM ({{fetched_records}})
