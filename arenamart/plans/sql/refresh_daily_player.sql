-- Each day reflects what had arrived by the last run that covered it.
WITH seen AS (
    FROM game_events
    WHERE arrived_at <= CASE
        WHEN date_utc IN ('2024-01-13', '2024-01-14') THEN TIMESTAMPTZ '2024-01-14 00:15:00+00'
        WHEN date_utc = '2024-01-12' THEN TIMESTAMPTZ '2024-01-13 00:15:00+00'
        ELSE TIMESTAMPTZ '2024-01-12 00:15:00+00'
    END
)
SELECT * FROM (WITH game_events AS (FROM seen) FROM (${fct_daily_player}))
