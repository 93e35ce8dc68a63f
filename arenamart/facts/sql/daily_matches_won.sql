SELECT player_id, date_utc, count(DISTINCT room_id) FILTER (position = 0) AS matches_won_reward
FROM game_events
WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed')
GROUP BY ALL
