SELECT player_id, date_utc, max(score) AS max_score, sum(score)::DOUBLE / count(score) AS avg_score,
       min(position) AS max_position, sum(position)::DOUBLE / count(position) AS avg_position
FROM game_events
WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed')
GROUP BY ALL
