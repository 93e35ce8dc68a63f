WITH run_days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM (${run_windows})
    WHERE status = 'success'
), judged AS (
    SELECT *, NOT EXISTS (
        FROM run_days
        WHERE run_days.selector = event.selector AND day = date_utc AND arrived_at <= started_at
          AND (run_days.selector = 'daily' OR timestamp_utc BETWEEN start_time AND end_time)
    ) AS missed
    FROM (SELECT *, unnest(['hourly', 'daily']) AS selector FROM game_events) AS event
)
SELECT selector, date_utc, count(*) AS event_count, count(*) FILTER (missed) AS missed_count,
       ifnull(sum(price_usd) FILTER (missed AND event_name = 'purchase'), 0)::DECIMAL(28, 2) AS missed_revenue
FROM judged
GROUP BY ALL
