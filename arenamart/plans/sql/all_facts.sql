-- The three tables in one. A key column is null for the tables whose key lacks it.
SELECT 'fct_daily_player' AS table_name, * FROM (${fct_daily_player})
UNION ALL BY NAME SELECT 'fct_games' AS table_name, * FROM (${fct_games})
UNION ALL BY NAME SELECT 'fct_rooms' AS table_name, * RENAME (tournament_id AS room_tournament) FROM (${fct_rooms})
