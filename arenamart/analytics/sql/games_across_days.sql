WITH entries AS (
    SELECT player_id, room_id, min(date_utc) AS join_date, min(timestamp_utc) AS joined_time
    FROM game_events
    WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL
    GROUP BY ALL
), stages AS (
    FROM game_events WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed', 'tournamentRewardClaimed')
)
SELECT entries.*,
       max(timestamp_utc) FILTER (event_name = 'tournamentFinished') AS submit_time,
       max(timestamp_utc) FILTER (event_name = 'tournamentRoomClosed') AS room_close_time,
       max(timestamp_utc) FILTER (event_name = 'tournamentRewardClaimed') AS claim_time,
       max(position) FILTER (event_name = 'tournamentRoomClosed') AS position,
       max(reward) FILTER (event_name = 'tournamentRoomClosed') AS reward,
       (epoch_us(claim_time) - epoch_us(room_close_time)) // 1000000 AS claim_wait_seconds,
       count(*) FILTER (date_utc > join_date) > 0 AS crosses_days
FROM entries LEFT JOIN stages USING (player_id, room_id)
GROUP BY player_id, room_id, join_date, joined_time
