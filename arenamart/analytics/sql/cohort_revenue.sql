WITH dated AS (
    SELECT *, max(date_utc) OVER () AS last_day
    FROM game_events JOIN (${active_days}) USING (player_id, date_utc)
), horizons AS (
    SELECT *, event_name = 'purchase' AND date_utc - cohort_date < horizon_days AS counts
    FROM (SELECT *, unnest([1, 7, 14, 28])::BIGINT AS horizon_days FROM dated)
)
SELECT cohort_date, horizon_days, count(DISTINCT player_id) AS cohort_size,
       count(DISTINCT player_id) FILTER (counts AND price_usd > 0) AS payers,
       ifnull(sum(price_usd) FILTER (counts), 0)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / cohort_size AS revenue_per_player,
       cohort_date + (horizon_days - 1)::INTEGER <= max(last_day) AS is_complete
FROM horizons
GROUP BY cohort_date, horizon_days
