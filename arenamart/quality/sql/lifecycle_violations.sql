WITH entries AS (
    SELECT player_id, room_id, list(DISTINCT event_name) AS stages,
           min(timestamp_utc) FILTER (event_name = 'tournamentJoined') AS joined,
           min(timestamp_utc) FILTER (event_name = 'tournamentFinished') AS finished,
           min(timestamp_utc) FILTER (event_name = 'tournamentRoomClosed') AS closed,
           min(timestamp_utc) FILTER (event_name = 'tournamentRewardClaimed') AS claimed,
           sum(coins_claimed) FILTER (event_name = 'tournamentRewardClaimed') AS coins,
           max(reward) FILTER (event_name = 'tournamentRoomClosed') AS prize
    FROM game_events
    WHERE player_id IS NOT NULL AND room_id IS NOT NULL
      AND event_name IN ('tournamentJoined', 'tournamentFinished', 'tournamentRoomClosed', 'tournamentRewardClaimed')
    GROUP BY ALL
), judged AS (
    SELECT player_id, room_id,
           NOT list_contains(stages, 'tournamentJoined') AS no_join,
           list_contains(stages, 'tournamentRewardClaimed') AND NOT list_contains(stages, 'tournamentRoomClosed')
               AS claim_without_close,
           finished < joined AS finish_before_join, closed < joined AS close_before_join,
           claimed < closed AS claim_before_close, coins > prize AS overclaimed
    FROM entries
)
SELECT player_id, room_id, name AS violation
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (player_id, room_id)))
WHERE value
