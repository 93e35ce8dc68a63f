SELECT player_id, min(date_utc) AS first_date, max(date_utc) AS last_date, count(DISTINCT date_utc) AS active_days,
       count(DISTINCT room_id) FILTER (event_name = 'tournamentJoined') AS rooms_joined,
       count(DISTINCT room_id) FILTER (event_name = 'tournamentRoomClosed' AND position = 0) AS rooms_won,
       ifnull(sum(coins_spent) FILTER (event_name = 'tournamentJoined'), 0)::BIGINT AS coins_spent,
       ifnull(sum(coins_claimed) FILTER (event_name = 'tournamentRewardClaimed'), 0)::BIGINT AS coins_won,
       ifnull(sum(price_usd) FILTER (event_name = 'purchase'), 0)::DECIMAL(28, 2) AS revenue,
       min(timestamp_utc) FILTER (event_name = 'purchase' AND price_usd > 0) AS first_purchase_time,
       last(balance_before ORDER BY timestamp_utc, balance_before)
           FILTER (timestamp_utc IS NOT NULL AND balance_before IS NOT NULL) AS last_balance
FROM game_events
WHERE player_id IS NOT NULL
GROUP BY player_id
