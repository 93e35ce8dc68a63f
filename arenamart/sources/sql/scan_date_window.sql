SELECT * EXCLUDE (arrived_at) FROM game_events WHERE date_utc BETWEEN '2024-01-12' AND '2024-01-13'
