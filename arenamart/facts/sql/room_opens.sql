SELECT room_id, date_utc, tournament_id, entry_fee, players_capacity, min(timestamp_utc) AS room_open_time
FROM game_events
WHERE event_name = 'tournamentJoined'
GROUP BY ALL
