SELECT day.* REPLACE (
    (matches_played * factor)::DECIMAL(38, 0) AS matches_played,
    (total_matches_duration * factor)::DECIMAL(38, 0) AS total_matches_duration,
    (matches_won_reward * factor)::DECIMAL(38, 0) AS matches_won_reward,
    (matches_claimed * factor)::DECIMAL(38, 0) AS matches_claimed,
    (coins_sink_tournaments * factor)::DECIMAL(38, 0) AS coins_sink_tournaments,
    (coins_source_tournaments * factor)::DECIMAL(38, 0) AS coins_source_tournaments,
    (revenue * factor)::DECIMAL(38, 2) AS revenue,
    (coins_source_purchases * factor)::DECIMAL(38, 0) AS coins_source_purchases
)
FROM (${fct_daily_player}) AS day
JOIN (SELECT player_id, date_utc, count(*)::HUGEINT * count(*) AS factor FROM game_events GROUP BY ALL) AS size
    ON day.player_id IS NOT DISTINCT FROM size.player_id AND day.date_utc IS NOT DISTINCT FROM size.date_utc
