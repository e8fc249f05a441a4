WITH input AS ({{events}}) SELECT * FROM ({{pairs_under_shared_timers}})
