-- Reads the relations daily_player, games and rooms.
SELECT table_name, fact_date, count(*) AS row_count, ifnull(sum(coins), 0)::BIGINT AS coins,
       sum(outcomes)::BIGINT AS outcomes
FROM (
    SELECT 'fct_daily_player', date_utc, coins_sink_tournaments, matches_won_reward FROM daily_player
    UNION ALL SELECT 'fct_games', date_utc, entry_fee, did_claim_reward FROM games
    UNION ALL SELECT 'fct_rooms', timezone('UTC', room_open_time)::DATE, total_coins_sink, is_closed FROM rooms
) AS facts(table_name, fact_date, coins, outcomes)
GROUP BY table_name, fact_date
