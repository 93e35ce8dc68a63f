WITH results AS (
    FROM (${match_results})
    WHERE player_id IS NOT NULL AND timestamp_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, timestamp_utc ORDER BY room_id DESC NULLS LAST, is_win DESC) = 1
)
SELECT purchase.player_id, purchase.timestamp_utc AS purchase_time, price_usd, balance_before,
       results.room_id AS last_room_id, results.timestamp_utc AS last_result_time,
       CASE is_win WHEN 1 THEN 'win' WHEN 0 THEN 'loss' ELSE 'none' END AS last_result
FROM (FROM game_events WHERE event_name = 'purchase') AS purchase
ASOF LEFT JOIN results ON purchase.player_id = results.player_id AND purchase.timestamp_utc >= results.timestamp_utc
