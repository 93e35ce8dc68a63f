SELECT room_id, max(tournament_id) AS tournament_id, max(entry_fee) AS entry_fee,
       max(players_capacity) AS players_capacity, min(timestamp_utc) AS room_open_time
FROM game_events
WHERE event_name = 'tournamentJoined'
GROUP BY ALL
