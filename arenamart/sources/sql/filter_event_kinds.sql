SELECT * EXCLUDE (arrived_at) FROM game_events WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed')
