WITH delays AS (
    SELECT timezone('UTC', timestamp_utc)::DATE AS event_date, date_utc,
           (epoch_us(arrived_at) - epoch_us(timestamp_utc)) // 1000000 AS delay
    FROM game_events
    WHERE timestamp_utc IS NOT NULL
)
SELECT event_date, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 7200) AS over_2h_count, count(*) FILTER (delay > 86400) AS over_24h_count,
       count(*) FILTER (date_utc IS DISTINCT FROM event_date) AS wrong_date_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY event_date
