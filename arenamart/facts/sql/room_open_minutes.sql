SELECT room_id, room_open_time, room_closing_time, room_open_duration
FROM (${fct_rooms})
