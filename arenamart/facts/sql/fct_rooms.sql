SELECT terms.room_id, tournament_id, players_capacity, entry_fee, room_open_time, room_closing_time, actual_players,
       ifnull(total_coins_sink, 0) AS total_coins_sink,
       ifnull(total_coins_rewards, 0) AS total_coins_rewards,
       ifnull(avg_play_duration, 0) AS avg_play_duration,
       ((epoch_us(room_closing_time) - epoch_us(room_open_time)) // 1000000) / 60 AS room_open_duration,
       (room_closing_time IS NOT NULL)::BIGINT AS is_closed,
       EXISTS (
           FROM game_events AS entry
           WHERE entry.event_name = 'tournamentJoined' AND entry.room_id IS NOT DISTINCT FROM terms.room_id
             AND entry.players_capacity <= metrics.actual_players
       )::BIGINT AS is_full
FROM (${room_terms}) AS terms
JOIN (${room_metrics}) AS metrics ON terms.room_id IS NOT DISTINCT FROM metrics.room_id
