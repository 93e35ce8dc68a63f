SELECT player_id, date_utc,
       last(balance_before ORDER BY timestamp_utc NULLS FIRST, balance_before NULLS FIRST) AS balance_day_end
FROM game_events
GROUP BY ALL
