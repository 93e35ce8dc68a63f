WITH prizes AS (
    SELECT player_id, room_id, max(reward) AS prize, max(timestamp_utc) AS won_at
    FROM game_events
    WHERE event_name = 'tournamentRoomClosed' AND player_id IS NOT NULL AND room_id IS NOT NULL
    GROUP BY ALL
)
SELECT player_id, count(*) AS rooms, sum(prize)::BIGINT AS coins, min(won_at) AS oldest_time,
       ifnull(sum(prize) FILTER (won_at < '2024-01-07 00:00:00+00'), 0)::BIGINT AS stale_coins
FROM prizes ANTI JOIN (FROM game_events WHERE event_name = 'tournamentRewardClaimed') USING (player_id, room_id)
WHERE prize > 0
GROUP BY ALL
