SELECT room_id, tournament_id, entry_fee, players_capacity, count(*) OVER (PARTITION BY room_id) AS version_count,
       count(*) AS join_count, min(timestamp_utc) AS first_join_time
FROM game_events
WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL AND tournament_id IS NOT NULL
  AND entry_fee IS NOT NULL AND players_capacity IS NOT NULL
GROUP BY room_id, tournament_id, entry_fee, players_capacity
QUALIFY version_count > 1
