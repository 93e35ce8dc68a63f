SELECT game.* EXCLUDE (score, position, reward, did_claim_reward, claim_time),
       ifnull(actual_players_in_room, 0) AS actual_players_in_room,
       score, position, reward, did_claim_reward, claim_time
FROM (${game_lifecycles}) AS game
LEFT JOIN (${room_occupancy}) USING (date_utc, room_id)
