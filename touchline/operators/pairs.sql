-- Reads a table "input" of events with their "position" in order and their "wait", which is NULL if nothing expires.
-- In a run of alternating sides, the second, fourth, ... event pairs with the one before. Returns structs c and r.
SELECT if(event.side = 0, event, before) AS c, if(event.side = 1, event, before) AS r
FROM (
    SELECT *, count(*) FILTER (NOT coalesce(alternates, false)) OVER (PARTITION BY event.device_id ORDER BY n) AS run
    FROM (
        SELECT event, row_number() OVER in_order AS n, lag(event) OVER in_order AS before,
            lag(side) OVER in_order <> side
                AND (wait IS NULL OR ts::HUGEINT - lag(ts) OVER in_order <= wait) AS alternates
        FROM input AS event
        WINDOW in_order AS (PARTITION BY device_id ORDER BY position)
    )
)
QUALIFY row_number() OVER (PARTITION BY event.device_id, run ORDER BY n) % 2 = 0
