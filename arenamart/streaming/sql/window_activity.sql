WITH windowed AS (
    SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', timestamp_utc))) - to_hours(unnest([0, 1, 2]))
                  AS window_start
    FROM game_events
)
SELECT window_start, tournament_id, count(*) AS event_count,
       count(*) FILTER (event_name = 'tournamentJoined') AS joins,
       ifnull(sum(coins_spent) FILTER (event_name = 'tournamentJoined'), 0)::BIGINT AS coins_sunk,
       ifnull(sum(coins_claimed) FILTER (event_name = 'tournamentRewardClaimed'), 0)::BIGINT AS coins_won,
       ifnull(sum(price_usd) FILTER (event_name = 'purchase'), 0)::DECIMAL(28, 2) AS revenue
FROM windowed
WHERE timestamp_utc <= window_start + INTERVAL 2 HOUR
GROUP BY ALL
