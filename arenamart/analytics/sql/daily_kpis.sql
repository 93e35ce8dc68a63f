SELECT date_utc, count(*) AS active_players, count(*) FILTER (day.revenue > 0) AS paying_players,
       sum(matches_played)::BIGINT AS matches_played, sum(day.revenue)::DECIMAL(28, 2) AS revenue,
       sum(day.revenue)::DOUBLE / active_players AS revenue_per_active,
       sum(day.revenue)::DOUBLE / nullif(paying_players, 0) AS revenue_per_payer
FROM (${fct_daily_player}) AS day
WHERE player_id IS NOT NULL AND date_utc IS NOT NULL
GROUP BY date_utc
