SELECT date_utc, player_id, tournament_id, room_id, play_duration, position, reward
FROM (${game_lifecycles})
