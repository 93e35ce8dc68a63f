SELECT date_utc, player_id, tournament_id, room_id, did_claim_reward
FROM (${game_lifecycles})
