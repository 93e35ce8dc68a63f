SELECT player_id, date_utc, streak_group, is_win, sum(copies)::BIGINT AS streak_length,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM (${streak_groups})
GROUP BY ALL
