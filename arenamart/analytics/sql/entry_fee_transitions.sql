WITH entries AS (
    SELECT player_id, room_id, min(timestamp_utc) AS joined_time, min(entry_fee) AS to_fee
    FROM game_events
    WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL
      AND timestamp_utc IS NOT NULL AND entry_fee IS NOT NULL
    GROUP BY ALL
)
SELECT from_fee, to_fee, count(*) AS moves, count(DISTINCT player_id) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY from_fee) AS share
FROM (SELECT *, lag(to_fee) OVER (PARTITION BY player_id ORDER BY joined_time, room_id) AS from_fee FROM entries)
WHERE from_fee IS NOT NULL
GROUP BY from_fee, to_fee
