SELECT table_name, multiplier::DECIMAL(38, 0) AS multiplier, count(*) AS row_count
FROM (
    SELECT 'fct_daily_player' AS table_name,
           if(player_id IS NULL OR date_utc IS NULL, 1, count(*)::HUGEINT * count(*)) AS multiplier
    FROM game_events GROUP BY player_id, date_utc
    UNION ALL
    SELECT 'fct_rooms', if(room_id IS NULL, 1, count(*)) FROM (${room_opens}) GROUP BY room_id
)
GROUP BY ALL
