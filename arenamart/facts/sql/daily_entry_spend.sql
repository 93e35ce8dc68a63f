SELECT player_id, date_utc, sum(coins_spent)::BIGINT AS coins_sink_tournaments
FROM game_events
WHERE event_name = 'tournamentJoined'
GROUP BY ALL
