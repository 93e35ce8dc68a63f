SELECT room_id,
       max(timestamp_utc) FILTER (stage = 'tournamentRoomClosed') AS room_closing_time,
       count(DISTINCT player_id) FILTER (stage = 'tournamentJoined') AS actual_players,
       (sum(coins_spent) FILTER (stage = 'tournamentJoined'))::BIGINT AS total_coins_sink,
       (sum(coins_claimed) FILTER (stage = 'tournamentRewardClaimed'))::BIGINT AS total_coins_rewards,
       avg(play_duration) FILTER (stage = 'tournamentFinished') AS avg_play_duration
FROM (SELECT *, if(room_id IS NULL, NULL, event_name) AS stage FROM game_events)
GROUP BY room_id
HAVING bool_or(event_name = 'tournamentJoined')
