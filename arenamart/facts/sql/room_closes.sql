SELECT room_id, max(timestamp_utc) AS room_closing_time
FROM game_events
WHERE event_name = 'tournamentRoomClosed' AND room_id IS NOT NULL
GROUP BY ALL
