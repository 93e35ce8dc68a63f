SELECT * EXCLUDE (hour) REPLACE (
    ifnull(start_date, hour::DATE - 1) AS start_date,
    ifnull(end_date, hour::DATE) AS end_date,
    ifnull(start_time, timezone('UTC', hour - INTERVAL 2 HOUR)) AS start_time,
    ifnull(end_time, timezone('UTC', hour)) AS end_time
)
FROM (SELECT *, date_trunc('hour', timezone('UTC', started_at)) AS hour FROM refresh_runs)
