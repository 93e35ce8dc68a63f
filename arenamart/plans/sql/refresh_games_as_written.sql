WITH first_seen AS (FROM game_events WHERE arrived_at <= '2024-01-13 00:05:00+00'),
    then_seen AS (FROM game_events WHERE arrived_at <= '2024-01-13 01:05:00+00'),
    first_slice AS (FROM first_seen WHERE timestamp_utc BETWEEN '2024-01-12 22:00:00+00' AND '2024-01-13 00:00:00+00'),
    then_slice AS (WITH game_events AS (FROM then_seen) FROM (${scan_time_window})),
    stored AS (
        SELECT game.* REPLACE (ifnull(room.actual_players_in_room, 0) AS actual_players_in_room)
        FROM (WITH game_events AS (FROM first_seen) FROM (${fct_games})) AS game
        LEFT JOIN (WITH game_events AS (FROM first_slice) FROM (${room_occupancy})) AS room USING (date_utc, room_id)
    ),
    computed AS (WITH game_events AS (FROM then_slice) FROM (${fct_games}))
SELECT * FROM stored ANTI JOIN computed USING (date_utc)
UNION ALL
SELECT * FROM computed
