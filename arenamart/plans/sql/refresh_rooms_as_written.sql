WITH first_seen AS (FROM game_events WHERE arrived_at <= '2024-01-13 00:05:00+00'),
    then_seen AS (FROM game_events WHERE arrived_at <= '2024-01-13 01:05:00+00'),
    then_slice AS (WITH game_events AS (FROM then_seen) FROM (${scan_time_window})),
    stored AS (WITH game_events AS (FROM first_seen) FROM (${fct_rooms_as_written})),
    computed AS (WITH game_events AS (FROM then_slice) FROM (${fct_rooms_as_written}))
SELECT * FROM stored ANTI JOIN computed USING (room_id)
UNION ALL
SELECT * FROM computed
