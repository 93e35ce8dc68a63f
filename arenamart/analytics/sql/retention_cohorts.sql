WITH active AS (${active_days}),
    sizes AS (SELECT cohort_date, count(DISTINCT player_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_date, date_utc - cohort_date AS age_days, cohort_size, count(*) AS active_players,
       count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_date)
GROUP BY cohort_date, age_days, cohort_size
