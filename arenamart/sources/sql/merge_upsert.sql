SELECT * EXCLUDE (is_stored) FROM (${rooms_before_and_after})
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY is_stored) = 1
