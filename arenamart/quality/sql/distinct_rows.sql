SELECT * EXCLUDE (arrived_at), count(*) AS copies, min(arrived_at) AS first_arrived_at
FROM game_events
GROUP BY ALL
