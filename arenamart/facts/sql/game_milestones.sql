SELECT date_utc, player_id, tournament_id, room_id, joined_time, submit_time, room_close_time, claim_time
FROM (${game_lifecycles})
