SELECT timestamp_utc, date_utc, player_id, balance_before, coins_claimed, price_usd
FROM game_events
WHERE event_name = 'purchase'
