SELECT DISTINCT player_id, date_utc, min(date_utc) OVER (PARTITION BY player_id) AS cohort_date
FROM game_events
WHERE player_id IS NOT NULL AND date_utc IS NOT NULL
