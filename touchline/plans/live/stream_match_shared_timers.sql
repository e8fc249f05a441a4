WITH input AS ({{timely_events}}) SELECT * FROM ({{pairs_under_shared_timers}})
