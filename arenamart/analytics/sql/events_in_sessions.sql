WITH paused AS (
    SELECT *, epoch_us(timestamp_utc) - lag(epoch_us(timestamp_utc)) OVER (
        PARTITION BY player_id ORDER BY timestamp_utc
    ) AS pause
    FROM game_events
    WHERE player_id IS NOT NULL AND timestamp_utc IS NOT NULL AND event_name IS DISTINCT FROM 'tournamentRoomClosed'
)
SELECT *, 1 + count(*) FILTER (pause >= 1800000000) OVER (PARTITION BY player_id ORDER BY timestamp_utc) AS session_no
FROM paused
