WITH studied AS (
    SELECT *, EXISTS (
        FROM game_events AS entry
        WHERE event_name = 'tournamentJoined' AND entry.player_id = day.player_id AND entry.date_utc = day.date_utc + 1
    ) AS returned
    FROM (${fct_daily_player}) AS day
    WHERE player_id IS NOT NULL AND matches_played > 0 AND date_utc < '2024-01-13'
)
SELECT max_losing_streak, count(*) AS player_days, count(*) FILTER (returned) AS returned_days,
       returned_days / player_days AS return_rate, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM studied
GROUP BY max_losing_streak
