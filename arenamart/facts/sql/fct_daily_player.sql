WITH credited AS (
    SELECT *, event_name IN ('tournamentFinished', 'tournamentRoomClosed') AS is_match FROM game_events
), measures AS (
    SELECT player_id, date_utc,
           count(DISTINCT room_id) FILTER (is_match) AS matches_played,
           (sum(play_duration) FILTER (is_match))::BIGINT AS total_matches_duration,
           count(DISTINCT room_id) FILTER (is_match AND position = 0) AS matches_won_reward,
           count(DISTINCT room_id) FILTER (event_name = 'tournamentRewardClaimed') AS matches_claimed,
           (sum(coins_spent) FILTER (event_name = 'tournamentJoined'))::BIGINT AS coins_sink_tournaments,
           (sum(coins_claimed) FILTER (event_name = 'tournamentRewardClaimed'))::BIGINT AS coins_source_tournaments,
           max(score) FILTER (is_match) AS max_score,
           avg(score) FILTER (is_match) AS avg_score,
           min(position) FILTER (is_match) AS max_position,
           avg(position) FILTER (is_match) AS avg_position,
           any_value(max_reward_won_streak) AS max_reward_won_streak,
           any_value(max_losing_streak) AS max_losing_streak,
           (sum(price_usd) FILTER (event_name = 'purchase'))::DECIMAL(28, 2) AS revenue,
           (sum(coins_claimed) FILTER (event_name = 'purchase'))::BIGINT AS coins_source_purchases
    FROM credited LEFT JOIN (${daily_max_streaks}) USING (player_id, date_utc)
    GROUP BY ALL
)
SELECT player_id, date_utc, balance_day_start, balance_day_end,
       coalesce(COLUMNS(* EXCLUDE (player_id, date_utc, balance_day_start, balance_day_end)), 0)
FROM (${opening_balance})
LEFT JOIN (${closing_balance}) USING (player_id, date_utc)
LEFT JOIN measures USING (player_id, date_utc)
