WITH dated AS (FROM game_events WHERE player_id IS NOT NULL AND date_utc IS NOT NULL),
flows AS (
    SELECT date_utc,
           ifnull(sum(coins_claimed) FILTER (event_name = 'tournamentRewardClaimed'), 0)::BIGINT AS coins_won,
           ifnull(sum(coins_claimed) FILTER (event_name = 'purchase'), 0)::BIGINT AS coins_bought,
           ifnull(sum(coins_claimed), 0)::BIGINT - coins_won - coins_bought AS coins_other,
           ifnull(sum(coins_spent) FILTER (event_name = 'tournamentJoined'), 0)::BIGINT AS coins_sunk,
           coins_won + coins_bought + coins_other - coins_sunk AS net_flow
    FROM dated
    GROUP BY date_utc
), balances AS (
    SELECT flows.date_utc, player_id,
           last(balance_before ORDER BY dated.date_utc, timestamp_utc NULLS FIRST, balance_before) AS balance
    FROM flows JOIN dated ON dated.date_utc <= flows.date_utc
    WHERE balance_before IS NOT NULL
    GROUP BY ALL
)
SELECT flows.*, ifnull(sum(balance), 0)::BIGINT AS coins_held
FROM flows LEFT JOIN balances USING (date_utc)
GROUP BY ALL
