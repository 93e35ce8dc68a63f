WITH active AS (${active_days})
SELECT day AS date_utc,
       count(DISTINCT player_id) FILTER (active.date_utc = day) AS active_1d,
       count(DISTINCT player_id) FILTER (active.date_utc >= day - 6) AS active_7d,
       count(DISTINCT player_id) AS active_28d,
       active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT date_utc AS day FROM active) JOIN active ON active.date_utc BETWEEN day - 27 AND day
GROUP BY day
