WITH runs AS (${run_windows}), counts AS (
    SELECT run_id, count(*) AS event_count
    FROM runs JOIN game_events ON date_utc BETWEEN start_date AND end_date
    WHERE arrived_at <= started_at AND (selector <> 'hourly' OR timestamp_utc BETWEEN start_time AND end_time)
    GROUP BY ALL
)
SELECT run_id, selector, start_date, end_date, start_time, end_time, ifnull(event_count, 0) AS event_count
FROM runs LEFT JOIN counts USING (run_id)
