SELECT run_hour - INTERVAL 2 HOUR AS start_time, run_hour AS end_time, count(*) AS arrived_count,
       count(*) FILTER (timestamp_utc BETWEEN run_hour - INTERVAL 2 HOUR AND run_hour) AS caught_count
FROM (
    SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS hour,
           if(arrived_at <= hour + INTERVAL 5 MINUTE, hour, hour + INTERVAL 1 HOUR) AS run_hour
    FROM game_events
)
GROUP BY run_hour
