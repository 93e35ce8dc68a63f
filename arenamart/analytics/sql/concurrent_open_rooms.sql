-- The number of open rooms can peak only at the start of an hour or at an opening, so those are counted.
WITH rooms AS (
    SELECT timezone('UTC', min(timestamp_utc) FILTER (event_name = 'tournamentJoined')) AS opening,
           timezone('UTC', max(timestamp_utc) FILTER (event_name = 'tournamentRoomClosed')) AS closing
    FROM game_events
    WHERE room_id IS NOT NULL
    GROUP BY room_id
    HAVING closing > opening
), hours AS (
    SELECT date_trunc('hour', value) AS start, count(*) FILTER (name = 'opening') AS opened,
           count(*) FILTER (name = 'closing') AS closed
    FROM (UNPIVOT rooms ON opening, closing)
    GROUP BY ALL
), levels AS (
    SELECT date_trunc('hour', instant) AS start, count(*) AS level
    FROM (SELECT opening AS instant FROM rooms UNION SELECT start FROM hours)
    JOIN rooms ON opening <= instant AND instant < closing
    GROUP BY instant
)
SELECT timezone('UTC', start) AS hour_start, opened, closed, ifnull(max(level), 0) AS peak_open
FROM hours LEFT JOIN levels USING (start)
GROUP BY ALL
