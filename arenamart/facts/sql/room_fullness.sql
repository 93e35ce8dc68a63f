SELECT room_id, actual_players, is_full
FROM (${fct_rooms})
