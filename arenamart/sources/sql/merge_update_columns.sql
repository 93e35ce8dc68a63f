SELECT * EXCLUDE (is_stored) REPLACE (
    first_value(room_closing_time) OVER newest_first AS room_closing_time,
    first_value(room_open_duration) OVER newest_first AS room_open_duration,
    first_value(is_closed) OVER newest_first AS is_closed,
    first_value(total_coins_rewards) OVER newest_first AS total_coins_rewards
)
FROM (${rooms_before_and_after})
WINDOW newest_first AS (PARTITION BY room_id ORDER BY is_stored)
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY is_stored DESC) = 1
