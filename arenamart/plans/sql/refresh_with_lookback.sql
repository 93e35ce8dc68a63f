-- Days and rooms within the look-back reflect all seen events, the others those that arrived a day earlier.
WITH seen AS (FROM game_events WHERE arrived_at <= '2024-01-14 00:15:00+00'),
delays AS (
    SELECT greatest(ceil((epoch_us(arrived_at) - epoch_us(timestamp_utc)) / 3600e6), 2)::BIGINT AS hours
    FROM seen WHERE timestamp_utc IS NOT NULL
    QUALIFY 1000 * count(*) OVER (ORDER BY hours) >= 995 * count(*) OVER ()
),
lookback AS (
    SELECT ifnull(min(hours), 2) AS lookback_hours, TIMESTAMP '2024-01-14' - to_hours(lookback_hours) AS start_time FROM delays
),
log AS (
    SELECT seen.*, arrived_at <= '2024-01-13 00:15:00+00' AS in_first_build,
           date_utc BETWEEN start_time::DATE AND '2024-01-14' AS in_dates,
           timezone('UTC', timestamp_utc) BETWEEN start_time AND '2024-01-14' AS in_times
    FROM seen, lookback
),
    of_days AS (FROM log WHERE in_first_build OR in_dates),
    of_rooms AS (FROM log QUALIFY in_first_build OR bool_or(in_dates AND in_times) OVER (PARTITION BY room_id)),
    daily_player AS (WITH game_events AS (FROM of_days) FROM (${fct_daily_player})),
    games AS (WITH game_events AS (FROM of_days) FROM (${fct_games})),
    rooms AS (WITH game_events AS (FROM of_rooms) FROM (${fct_rooms}))
SELECT totals.*, lookback_hours FROM (${control_totals}) AS totals, lookback
