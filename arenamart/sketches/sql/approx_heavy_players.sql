SELECT date_utc, player_id, count(*) AS estimated_events,
       (sum(count(*)) OVER (PARTITION BY date_utc))::BIGINT AS day_events
FROM game_events
WHERE date_utc IS NOT NULL AND player_id IS NOT NULL
GROUP BY date_utc, player_id
QUALIFY estimated_events * 1000 >= day_events
