WITH RECURSIVE seats AS (
    SELECT player_id, room_id, count(*) OVER (PARTITION BY player_id) AS joined
    FROM game_events
    WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL
    GROUP BY player_id, room_id
), linked AS (
    SELECT a.player_id, b.player_id AS peer
    FROM seats AS a JOIN seats AS b ON a.room_id = b.room_id AND a.player_id <> b.player_id
    GROUP BY a.player_id, b.player_id
    HAVING count(*) >= 3 AND count(*) * 5 >= max(greatest(a.joined, b.joined))
), reached AS (
    SELECT player_id, player_id AS member FROM linked
    UNION
    SELECT linked.player_id, member FROM linked JOIN reached ON peer = reached.player_id
    WHERE member < linked.player_id
)
SELECT player_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, links
FROM (SELECT player_id, min(member) AS ring_id FROM reached GROUP BY ALL)
JOIN (SELECT player_id, count(*) AS links FROM linked GROUP BY ALL) USING (player_id)
