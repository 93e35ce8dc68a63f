SELECT player_id, date_utc, coalesce(COLUMNS(* EXCLUDE (player_id, date_utc)), 0)
FROM (${daily_coin_flow})
