-- Each day or room reflects what had arrived by the last run that covered it.
WITH log AS (SELECT *, arrived_at <= '2024-01-12 23:00:00+00' AS in_first_build FROM game_events),
    runs AS (
        FROM (${run_windows}) SEMI JOIN (
            FROM refresh_runs
            WHERE start_date IS NULL AND end_date IS NULL AND start_time IS NULL AND end_time IS NULL
        ) USING (run_id)
        WHERE status = 'success' AND started_at > '2024-01-12 23:00:00+00' AND started_at < '2024-01-13 02:00:00+00'
    ),
    room_runs AS (
        SELECT DISTINCT room_id, started_at
        FROM log JOIN runs ON selector = 'hourly' AND arrived_at <= started_at
            AND date_utc BETWEEN start_date AND end_date AND timestamp_utc BETWEEN start_time AND end_time
    ),
    daily_player AS (
        WITH game_events AS (
            FROM log WHERE in_first_build OR EXISTS (
                FROM runs
                WHERE selector = 'daily' AND arrived_at <= started_at AND date_utc BETWEEN start_date AND end_date
            )
        )
        FROM (${fct_daily_player})
    ),
    games AS (
        WITH game_events AS (
            FROM log WHERE in_first_build OR EXISTS (
                FROM runs
                WHERE selector = 'hourly' AND arrived_at <= started_at
                  AND date_utc BETWEEN timezone('UTC', start_time)::DATE AND timezone('UTC', end_time)::DATE
            )
        )
        FROM (${fct_games})
    ),
    rooms AS (
        WITH game_events AS (
            FROM log WHERE in_first_build OR EXISTS (
                FROM room_runs WHERE room_runs.room_id IS NOT DISTINCT FROM log.room_id AND arrived_at <= started_at
            )
        )
        FROM (${fct_rooms})
    )
${control_totals}
