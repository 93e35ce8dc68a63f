SELECT room_id, date_utc, count(DISTINCT player_id) AS actual_players_in_room
FROM game_events
WHERE event_name = 'tournamentJoined' AND date_utc IS NOT NULL AND room_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY ALL
