SELECT table_name, if(table_name = 'fct_rooms', 'room_id', 'date_utc') AS column_name,
       player_id, tournament_id, room_id
FROM (${all_facts})
WHERE if(table_name = 'fct_rooms', room_id IS NULL, date_utc IS NULL)
