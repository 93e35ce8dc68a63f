SELECT player_id, date_utc, timestamp_utc, room_id, (position IS NOT DISTINCT FROM 0)::BIGINT AS is_win
FROM game_events
WHERE event_name = 'tournamentRoomClosed'
