-- A run is named by its kind and by the number of results of the other kind before it.
WITH numbered AS (
    SELECT *, sum(is_win) OVER in_order AS wins, sum(1 - is_win) OVER in_order AS losses
    FROM (${match_results})
    WHERE player_id IS NOT NULL AND timestamp_utc IS NOT NULL
    WINDOW in_order AS (PARTITION BY player_id ORDER BY timestamp_utc, room_id NULLS FIRST, is_win)
), runs AS (
    SELECT player_id, is_win, count(*) AS length, max(wins + losses) AS ends_at, max(timestamp_utc) AS last_time
    FROM numbered
    GROUP BY player_id, is_win, if(is_win = 1, losses, wins)
)
SELECT player_id, arg_max(is_win, ends_at) AS current_is_win, arg_max(length, ends_at) AS current_length,
       max(last_time) AS last_result_time, max(length * is_win) AS longest_win_streak,
       max(length * (1 - is_win)) AS longest_losing_streak
FROM runs
GROUP BY ALL
