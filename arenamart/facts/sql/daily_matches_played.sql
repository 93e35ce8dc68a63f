SELECT player_id, date_utc, count(DISTINCT room_id) AS matches_played,
       sum(play_duration)::BIGINT AS total_matches_duration
FROM game_events
WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed')
GROUP BY ALL
