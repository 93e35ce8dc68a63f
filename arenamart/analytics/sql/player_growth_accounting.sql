WITH weeks AS (SELECT DISTINCT player_id, date_trunc('week', date_utc)::DATE AS week_start FROM (${active_days})),
counted AS (
    SELECT week_start, count(*) AS active_players, count(*) FILTER (before IS NULL) AS new_players,
           count(*) FILTER (before = week_start - 7) AS retained_players,
           count(*) FILTER (before < week_start - 7) AS returned_players
    FROM (SELECT *, lag(week_start) OVER (PARTITION BY player_id ORDER BY week_start) AS before FROM weeks)
    GROUP BY ALL
)
SELECT this.*, ifnull(previous.active_players, 0) - this.retained_players AS lapsed_players
FROM counted AS this LEFT JOIN counted AS previous ON previous.week_start = this.week_start - 7
