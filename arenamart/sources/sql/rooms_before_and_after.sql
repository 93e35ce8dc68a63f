-- The rooms made from the events that arrived by 00:05, and those made from the events that arrived later.
WITH log AS (FROM game_events)
SELECT *, true AS is_stored
FROM (WITH game_events AS (FROM log WHERE arrived_at <= '2024-01-13 00:05:00+00') FROM (${fct_rooms}))
UNION ALL
SELECT *, false
FROM (WITH game_events AS (FROM log WHERE arrived_at > '2024-01-13 00:05:00+00') FROM (${fct_rooms}))
