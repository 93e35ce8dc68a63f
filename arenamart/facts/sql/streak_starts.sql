SELECT *, (is_win > lag(is_win, 1, 0) OVER in_order)::BIGINT AS streak_start
FROM (SELECT *, count(*) AS copies FROM (${match_results}) GROUP BY ALL)
WINDOW in_order AS (
    PARTITION BY player_id, date_utc ORDER BY timestamp_utc NULLS FIRST, room_id NULLS FIRST, is_win
)
