WITH places AS (
    SELECT room_id, player_id, max(position) AS place
    FROM game_events
    WHERE event_name = 'tournamentRoomClosed' AND position IS NOT NULL
    GROUP BY ALL
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS meetings,
       count(*) FILTER (a.place < b.place) AS a_ahead, count(*) FILTER (a.place > b.place) AS b_ahead,
       count(*) FILTER (a.place = b.place) AS draws
FROM places AS a JOIN places AS b ON a.room_id = b.room_id AND a.player_id < b.player_id
GROUP BY ALL
HAVING meetings >= 2
