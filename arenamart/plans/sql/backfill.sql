-- Days and rooms in the range reflect all their events, the others those that arrived before the outage.
WITH log AS (
    SELECT *, arrived_at <= '2024-01-03 00:00:00+00' AS in_first_build,
           date_utc BETWEEN '2024-01-01' AND '2024-01-12' AS in_dates,
           timestamp_utc BETWEEN '2024-01-01 00:00:00+00' AND '2024-01-13 00:00:00+00' AS in_times
    FROM game_events
),
    of_days AS (FROM log WHERE in_first_build OR in_dates),
    of_rooms AS (FROM log QUALIFY in_first_build OR bool_or(in_dates AND in_times) OVER (PARTITION BY room_id)),
    daily_player AS (WITH game_events AS (FROM of_days) FROM (${fct_daily_player})),
    games AS (WITH game_events AS (FROM of_days) FROM (${fct_games})),
    rooms AS (WITH game_events AS (FROM of_rooms) FROM (${fct_rooms}))
${control_totals}
