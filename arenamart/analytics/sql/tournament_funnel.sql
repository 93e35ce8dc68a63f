WITH games AS (
    SELECT date_utc, tournament_id, CASE
        WHEN submit_time IS NULL THEN 0
        WHEN room_close_time IS NULL THEN 1
        WHEN ifnull(reward, 0) <= 0 THEN 2
        ELSE 3 + did_claim_reward
    END AS stage
    FROM (${fct_games})
)
SELECT date_utc, tournament_id, count(*) AS entries, count(*) FILTER (stage >= 1) AS finished,
       count(*) FILTER (stage >= 2) AS closed, count(*) FILTER (stage >= 3) AS rewarded,
       count(*) FILTER (stage = 4) AS claimed, finished / entries AS finish_rate,
       claimed / nullif(rewarded, 0) AS claim_rate
FROM games
GROUP BY date_utc, tournament_id
