SELECT * FROM game_events
