SELECT room.* REPLACE (
    last_open_time AS room_open_time,
    actual_players * factor AS actual_players,
    total_coins_sink * factor AS total_coins_sink,
    total_coins_rewards * factor AS total_coins_rewards,
    avg_play_duration * factor AS avg_play_duration
)
FROM (${fct_rooms}) AS room
JOIN (
    SELECT room_id, count(*) AS factor, max(room_open_time) AS last_open_time FROM (${room_opens}) GROUP BY ALL
) AS opens ON room.room_id IS NOT DISTINCT FROM opens.room_id
