WITH early AS (FROM game_events WHERE arrived_at <= '2024-01-13 01:05:00+00'),
    active_rooms AS (SELECT DISTINCT room_id FROM (${scan_time_window})),
    before AS (WITH game_events AS (FROM early) FROM (${all_facts})),
    after AS (
        FROM (${all_facts}) AS fact
        WHERE date_utc IN ('2024-01-12', '2024-01-13') OR table_name = 'fct_rooms' AND EXISTS (
            FROM active_rooms WHERE active_rooms.room_id IS NOT DISTINCT FROM fact.room_id
        )
    ),
    changed AS (SELECT table_name, date_utc, player_id, tournament_id, room_id FROM (FROM after EXCEPT FROM before)),
    stored AS (SELECT table_name, date_utc, player_id, tournament_id, room_id FROM before)
SELECT *, 'inserted' AS change_kind FROM (FROM changed EXCEPT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM changed INTERSECT FROM stored)
