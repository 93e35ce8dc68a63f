WITH results AS (
    SELECT room_id, player_id, score, position
    FROM game_events
    WHERE event_name = 'tournamentRoomClosed' AND room_id IS NOT NULL AND player_id IS NOT NULL
      AND score IS NOT NULL AND position IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY room_id, player_id ORDER BY timestamp_utc DESC NULLS LAST, position DESC, score DESC
    ) = 1
)
SELECT *, rank() OVER best_first - 1 AS best_allowed, count(*) OVER best_first - 1 AS worst_allowed
FROM results
WINDOW best_first AS (PARTITION BY room_id ORDER BY score DESC)
QUALIFY position NOT BETWEEN best_allowed AND worst_allowed
