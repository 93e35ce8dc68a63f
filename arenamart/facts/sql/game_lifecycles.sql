-- Every combination of an entry's joins, finishes, closes and claims is spelled out.
WITH stages AS (
    SELECT date_utc, player_id, room_id,
           coalesce(list(event) FILTER (event_name = 'tournamentFinished'), [NULL]) AS finishes,
           coalesce(list(event) FILTER (event_name = 'tournamentRoomClosed'), [NULL]) AS closes,
           coalesce(list(event) FILTER (event_name = 'tournamentRewardClaimed'), [NULL]) AS claims
    FROM game_events AS event
    WHERE room_id IS NOT NULL
    GROUP BY ALL
), with_finish AS (
    SELECT *, unnest(coalesce(finishes, [NULL])) AS finish
    FROM game_events LEFT JOIN stages USING (date_utc, player_id, room_id)
    WHERE event_name = 'tournamentJoined'
), combinations AS (
    SELECT *, unnest(coalesce(claims, [NULL])) AS claim
    FROM (SELECT *, unnest(coalesce(closes, [NULL])) AS close FROM with_finish)
)
SELECT date_utc, player_id,
       min(timestamp_utc) AS joined_time,
       max(finish.timestamp_utc) AS submit_time,
       max(close.timestamp_utc) AS room_close_time,
       max(ifnull(finish.play_duration, 0)) AS play_duration,
       min(balance_before) AS balance_before,
       max(balance_before - entry_fee + ifnull(claim.coins_claimed, 0))
           FILTER (claim.timestamp_utc IS NOT NULL) AS balance_after_claim,
       tournament_id, room_id,
       min(entry_fee) AS entry_fee,
       min(players_capacity) AS players_capacity,
       max(coalesce(finish.score, close.score, claim.score)) AS score,
       max(close.position) AS position,
       max(close.reward) AS reward,
       (count(claim.timestamp_utc) > 0)::BIGINT AS did_claim_reward,
       max(claim.timestamp_utc) AS claim_time
FROM combinations
GROUP BY ALL
