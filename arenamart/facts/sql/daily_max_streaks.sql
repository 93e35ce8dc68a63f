SELECT player_id, date_utc,
       max(streak_length * is_win) AS max_reward_won_streak,
       max(streak_length * (1 - is_win)) AS max_losing_streak
FROM (${streak_lengths})
GROUP BY ALL
