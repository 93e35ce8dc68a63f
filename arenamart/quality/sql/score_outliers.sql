WITH games AS (
    SELECT tournament_id, room_id, player_id, max(score) AS score
    FROM game_events
    WHERE event_name = 'tournamentFinished' AND tournament_id IS NOT NULL AND room_id IS NOT NULL
      AND player_id IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
), quartiles AS (
    SELECT tournament_id, list(score ORDER BY score)[(count(*) + 3) // 4] AS lower_quartile,
           list(score ORDER BY score)[(count(*) * 3 + 3) // 4] AS upper_quartile
    FROM games
    GROUP BY tournament_id
)
SELECT * FROM games JOIN quartiles USING (tournament_id)
WHERE score > upper_quartile + 3 * (upper_quartile::HUGEINT - lower_quartile)
