SELECT date_utc, player_id, tournament_id, room_id, score
FROM (${game_lifecycles})
