SELECT run_date - 1 AS start_date, run_date AS end_date, count(*) AS arrived_count,
       count(*) FILTER (run_date - date_utc IN (0, 1)) AS caught_count
FROM (SELECT *, timezone('UTC', arrived_at) AS arrival, arrival::DATE + (arrival::TIME > '00:15')::INTEGER AS run_date FROM game_events)
GROUP BY run_date
