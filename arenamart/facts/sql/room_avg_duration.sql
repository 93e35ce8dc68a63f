SELECT room_id, sum(play_duration)::DOUBLE / count(play_duration) AS avg_play_duration
FROM game_events
WHERE event_name = 'tournamentFinished' AND room_id IS NOT NULL
GROUP BY ALL
