-- A key's two rows differ in a column if they hold two distinct values there. Lists make null a value.
WITH days AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (player_id, date_utc))])
    FROM ((${fct_daily_player}) UNION ALL (${fct_daily_player_as_written}))
    GROUP BY player_id, date_utc
), games AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (date_utc, player_id, tournament_id, room_id))])
    FROM ((${fct_games}) UNION ALL (${fct_games_as_written}))
    GROUP BY date_utc, player_id, tournament_id, room_id
), rooms AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (room_id))])
    FROM ((${fct_rooms}) UNION ALL (${fct_rooms_as_written}))
    GROUP BY room_id
)
-- A row of nulls is added to each table, so that an empty one still lists its columns.
SELECT table_name, name AS column_name, count(value) AS rows_compared, count(*) FILTER (value > 1) AS rows_differing
FROM (
    SELECT 'fct_daily_player' AS table_name, *
    FROM (FROM days UNION ALL SELECT max(COLUMNS(*)) FROM days WHERE false)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_games', *
    FROM (FROM games UNION ALL SELECT max(COLUMNS(*)) FROM games WHERE false)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_rooms', *
    FROM (FROM rooms UNION ALL SELECT max(COLUMNS(*)) FROM rooms WHERE false)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
GROUP BY ALL
