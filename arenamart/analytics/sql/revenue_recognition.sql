-- A lot holds the bought coins numbered from bought - coins to bought. A day uses those from used - coins_used to used.
WITH moves AS (
    SELECT player_id, timezone('UTC', timestamp_utc)::DATE AS event_date,
           if(event_name = 'purchase', price_usd, 0) AS price,
           if(event_name = 'purchase', coins_claimed, -coins_spent) AS coins,
           sum(greatest(coins, 0)) OVER so_far AS bought, sum(coins) OVER so_far AS balance
    FROM game_events
    WHERE player_id IS NOT NULL AND timestamp_utc IS NOT NULL
      AND (event_name = 'purchase' AND coins_claimed > 0 AND price_usd > 0 OR event_name = 'tournamentJoined' AND coins_spent > 0)
    WINDOW so_far AS (PARTITION BY player_id ORDER BY timestamp_utc, event_name, price_usd, coins_claimed ROWS UNBOUNDED PRECEDING)
),
balances AS (
    SELECT player_id, event_date, sum(price) AS booked, max(bought) AS bought,
           sum(sum(coins)) OVER so_far - least(min(min(balance)) OVER so_far, 0) AS coins_left
    FROM moves GROUP BY player_id, event_date
    WINDOW so_far AS (PARTITION BY player_id ORDER BY event_date)
),
days AS (
    SELECT *, bought - coins_left AS used,
           used - lag(bought - coins_left, 1, 0) OVER (PARTITION BY player_id ORDER BY event_date) AS coins_used
    FROM balances
)
SELECT days.player_id, days.event_date, booked::DECIMAL(28, 2) AS booked_revenue, coins_used::BIGINT AS coins_used,
       fsum(price::DOUBLE * greatest(least(lot.bought, used) - greatest(lot.bought - coins, used - coins_used), 0) / coins)
           AS recognized_revenue,
       coins_left::BIGINT AS coins_left,
       fsum(price::DOUBLE * least(greatest(lot.bought - used, 0), coins) / coins) AS deferred_revenue
FROM days JOIN moves AS lot ON lot.player_id = days.player_id AND lot.event_date <= days.event_date AND coins > 0
WHERE booked > 0 OR coins_used > 0
GROUP BY days.player_id, days.event_date, booked, coins_used, coins_left
