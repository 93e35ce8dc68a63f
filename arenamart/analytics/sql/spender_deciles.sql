WITH payers AS (
    SELECT player_id, sum(price_usd)::DECIMAL(28, 2) AS amount
    FROM game_events
    WHERE event_name = 'purchase' AND player_id IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
), ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY amount DESC, player_id) - 1) // count(*) OVER () AS decile
    FROM payers
)
SELECT decile, count(*) AS players, sum(amount)::DECIMAL(28, 2) AS revenue, min(amount) AS min_revenue,
       max(amount) AS max_revenue,
       (sum(sum(amount)) OVER (ORDER BY decile))::DOUBLE / (sum(sum(amount)) OVER ())::DOUBLE AS cumulative_share
FROM ranked
GROUP BY decile
