SELECT date_utc, player_id, room_id, tournament_id, count(*) AS cnt
FROM game_events
WHERE event_name = 'tournamentJoined' AND date_utc BETWEEN '2024-01-12' AND '2024-01-13'
GROUP BY ALL
HAVING cnt > 1
