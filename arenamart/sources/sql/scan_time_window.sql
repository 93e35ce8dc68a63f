SELECT * FROM (${scan_date_window})
WHERE timestamp_utc BETWEEN '2024-01-12 23:00:00+00' AND '2024-01-13 01:00:00+00'
