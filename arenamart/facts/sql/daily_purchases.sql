SELECT player_id, date_utc, sum(price_usd)::DECIMAL(28, 2) AS revenue,
       sum(coins_claimed)::BIGINT AS coins_source_purchases
FROM game_events
WHERE event_name = 'purchase'
GROUP BY ALL
