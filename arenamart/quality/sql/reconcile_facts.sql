SELECT player_id, date_utc, any_value(coins_sink_tournaments) AS coins_paid,
       ifnull(sum(entry_fee), 0)::BIGINT AS fees_listed, any_value(matches_claimed) AS day_claims,
       ifnull(sum(did_claim_reward), 0)::BIGINT AS game_claims
FROM (${fct_daily_player}) LEFT JOIN (${fct_games}) USING (player_id, date_utc)
WHERE player_id IS NOT NULL AND date_utc IS NOT NULL
GROUP BY ALL
HAVING coins_paid <> fees_listed OR day_claims <> game_claims
