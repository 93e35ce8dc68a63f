SELECT * EXCLUDE (streak_start), (sum(streak_start) OVER in_order)::BIGINT AS streak_group
FROM (${streak_starts})
WINDOW in_order AS (
    PARTITION BY player_id, date_utc ORDER BY timestamp_utc NULLS FIRST, room_id NULLS FIRST, is_win
)
