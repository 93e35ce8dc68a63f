SELECT player_id, date_utc,
       first(balance_before ORDER BY timestamp_utc NULLS FIRST, balance_before NULLS FIRST) AS balance_day_start
FROM game_events
GROUP BY ALL
