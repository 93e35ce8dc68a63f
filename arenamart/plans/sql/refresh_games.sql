-- Each day reflects what had arrived by the last run that covered it.
WITH seen AS (
    FROM game_events
    WHERE arrived_at <= '2024-01-13 00:05:00+00'
       OR arrived_at <= '2024-01-13 01:05:00+00' AND date_utc IN ('2024-01-12', '2024-01-13')
)
SELECT * FROM (WITH game_events AS (FROM seen) FROM (${fct_games}))
