WITH bests AS (
    SELECT date_utc, tournament_id, player_id, max(score) AS best_score,
           first(timestamp_utc ORDER BY score DESC, timestamp_utc NULLS LAST) AS achieved_time
    FROM game_events
    WHERE event_name = 'tournamentFinished' AND date_utc IS NOT NULL AND tournament_id IS NOT NULL
      AND player_id IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
)
SELECT date_utc, tournament_id, row_number() OVER best_first AS place, player_id, best_score, achieved_time
FROM bests
WINDOW best_first AS (
    PARTITION BY date_utc, tournament_id ORDER BY best_score DESC, achieved_time NULLS LAST, player_id
)
QUALIFY place <= 10
