SELECT event_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT COLUMNS(* EXCLUDE (arrived_at))::VARCHAR FROM game_events)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (event_name))))
GROUP BY ALL
