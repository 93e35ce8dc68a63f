SELECT player_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time, count(*) AS event_count,
       count(*) FILTER (event_name = 'tournamentJoined') AS joins,
       ifnull(sum(price_usd) FILTER (event_name = 'purchase'), 0)::DECIMAL(28, 2) AS revenue
FROM (${events_in_sessions})
GROUP BY player_id, session_no
