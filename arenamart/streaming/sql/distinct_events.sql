SELECT DISTINCT * EXCLUDE (arrived_at) FROM game_events
