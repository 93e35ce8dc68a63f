WITH entries AS (
    SELECT player_id, room_id, min(timestamp_utc) AS joined_time, max(coins_spent) AS coins_spent
    FROM game_events
    WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL
      AND timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM entries
WHERE NOT EXISTS (
    FROM game_events AS finish
    WHERE event_name = 'tournamentFinished' AND finish.player_id = entries.player_id
      AND finish.room_id = entries.room_id
      AND timestamp_utc BETWEEN joined_time AND joined_time + INTERVAL 15 MINUTE
)
