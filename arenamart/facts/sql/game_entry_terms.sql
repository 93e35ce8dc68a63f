SELECT date_utc, player_id, tournament_id, room_id, balance_before, entry_fee, players_capacity
FROM (${game_lifecycles})
