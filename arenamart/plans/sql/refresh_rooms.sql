-- Each room reflects what had arrived by the last run that found it active.
WITH seen AS (
    FROM game_events
    WHERE arrived_at <= '2024-01-13 01:05:00+00'
    QUALIFY arrived_at <= '2024-01-13 00:05:00+00' OR bool_or(
        date_utc BETWEEN '2024-01-12' AND '2024-01-13'
        AND timestamp_utc BETWEEN '2024-01-12 23:00:00+00' AND '2024-01-13 01:00:00+00'
    ) OVER (PARTITION BY room_id)
)
SELECT * FROM (WITH game_events AS (FROM seen) FROM (${fct_rooms}))
