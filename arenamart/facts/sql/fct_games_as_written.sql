WITH recent AS (
    FROM game_events WHERE timestamp_utc BETWEEN '2024-01-12 23:00:00+00' AND '2024-01-13 01:00:00+00'
)
SELECT game.* REPLACE (ifnull(room.actual_players_in_room, 0) AS actual_players_in_room)
FROM (${fct_games}) AS game
LEFT JOIN (WITH game_events AS (FROM recent) FROM (${room_occupancy})) AS room USING (date_utc, room_id)
