SELECT room_id, count(DISTINCT player_id) AS actual_players, sum(coins_spent)::BIGINT AS total_coins_sink
FROM game_events
WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL
GROUP BY ALL
