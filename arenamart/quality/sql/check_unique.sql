SELECT event_name, player_id, room_id, count(*) AS cnt
FROM game_events
WHERE event_name IN ('tournamentJoined', 'tournamentFinished', 'tournamentRoomClosed', 'tournamentRewardClaimed')
GROUP BY ALL
HAVING cnt > 1
