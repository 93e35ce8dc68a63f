WITH arrivals AS (
    SELECT room_id, player_id, min(epoch_us(timestamp_utc)) AS arrival, max(tournament_id) AS tournament_id,
           min(players_capacity) AS capacity
    FROM game_events
    WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL AND player_id IS NOT NULL
      AND tournament_id IS NOT NULL AND timestamp_utc IS NOT NULL AND players_capacity > 0
    GROUP BY room_id, player_id
), fills AS (
    SELECT max(tournament_id) AS tournament_id,
           (list(arrival ORDER BY arrival)[min(capacity)] - min(arrival)) // 1000000 AS wait
    FROM arrivals
    GROUP BY room_id
)
SELECT tournament_id, count(*) AS rooms, count(wait) AS filled_rooms,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 90 + 99) // 100] AS p90_seconds
FROM fills
GROUP BY tournament_id
