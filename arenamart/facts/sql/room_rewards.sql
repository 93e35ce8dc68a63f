SELECT room_id, sum(coins_claimed)::BIGINT AS total_coins_rewards
FROM game_events
WHERE event_name = 'tournamentRewardClaimed' AND room_id IS NOT NULL
GROUP BY ALL
