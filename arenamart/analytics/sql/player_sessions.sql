SELECT player_id, session_no, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time,
       count(*) AS event_count, count(DISTINCT room_id) FILTER (event_name = 'tournamentJoined') AS rooms_joined,
       ifnull(sum(price_usd) FILTER (event_name = 'purchase'), 0)::DECIMAL(28, 2) AS revenue,
       max(pause) FILTER (session_no > 1) // 1000000 AS pause_seconds
FROM (${events_in_sessions})
GROUP BY player_id, session_no
