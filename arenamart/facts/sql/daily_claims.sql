SELECT player_id, date_utc, count(DISTINCT room_id) AS matches_claimed,
       sum(coins_claimed)::BIGINT AS coins_source_tournaments
FROM game_events
WHERE event_name = 'tournamentRewardClaimed'
GROUP BY ALL
