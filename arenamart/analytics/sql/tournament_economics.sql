SELECT ['day', 'tournament', NULL, 'all'][grouping(tournament_id, open_date) + 1] AS grain,
       tournament_id, open_date, count(*) AS rooms, sum(is_full)::BIGINT AS full_rooms,
       sum(is_closed)::BIGINT AS closed_rooms, sum(actual_players)::BIGINT AS players,
       sum(total_coins_sink)::BIGINT AS coins_in, sum(total_coins_rewards)::BIGINT AS coins_out,
       coins_out / nullif(coins_in, 0) AS payout_ratio
FROM (SELECT *, timezone('UTC', room_open_time)::DATE AS open_date FROM (${fct_rooms}) WHERE room_id IS NOT NULL)
GROUP BY ROLLUP (tournament_id, open_date)
HAVING count(*) > 0
