WITH ledger AS (
    SELECT DISTINCT player_id, timestamp_utc, balance_before,
           ifnull(coins_claimed, 0) - ifnull(coins_spent, 0) AS change
    FROM game_events
    WHERE player_id IS NOT NULL AND timestamp_utc IS NOT NULL AND balance_before IS NOT NULL
), gaps AS (
    SELECT *, balance_before - lag(balance_before + change) OVER in_order AS gap
    FROM ledger
    WINDOW in_order AS (PARTITION BY player_id ORDER BY timestamp_utc, balance_before, change)
)
SELECT player_id, count(gap) AS checked_count, count(*) FILTER (gap <> 0) AS break_count,
       sum(gap)::BIGINT AS net_gap, max(abs(gap)) AS largest_gap,
       min(timestamp_utc) FILTER (gap <> 0) AS first_break_time
FROM gaps
GROUP BY ALL
HAVING break_count > 0
