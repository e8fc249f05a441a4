WITH given AS ({{events}}) SELECT kind, row_id, device_id, ts, outcome, other_id FROM ({{outcomes}})
