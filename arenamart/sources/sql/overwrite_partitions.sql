SELECT * FROM game_events
WHERE arrived_at <= '2024-01-13 01:05:00+00' OR date_utc BETWEEN '2024-01-12' AND '2024-01-13'
