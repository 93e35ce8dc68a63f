SELECT date_utc, player_id, tournament_id, room_id, balance_after_claim
FROM (${game_lifecycles})
