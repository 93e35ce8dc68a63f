SELECT *
FROM (SELECT DISTINCT player_id, date_utc FROM game_events)
LEFT JOIN (${daily_entry_spend}) USING (player_id, date_utc)
LEFT JOIN (${daily_claims}) USING (player_id, date_utc)
LEFT JOIN (${daily_purchases}) USING (player_id, date_utc)
