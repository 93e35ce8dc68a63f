-- Every line but headers and empty ones, with its unquoted `fields` and its fault, if it has one.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM event_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS fields
    FROM split
), cells AS (
    SELECT file_name, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place,
           unnest([
               'timestamp_utc', 'date_utc', 'event_name', 'player_id', 'tournament_id', 'room_id',
               'balance_before', 'entry_fee', 'coins_spent', 'players_capacity', 'play_duration', 'score',
               'position', 'reward', 'coins_claimed', 'price_usd'
           ]) AS name
    FROM unquoted
    WHERE len(raw) = 16 AND array_to_string(raw, ',') = line_text
), misfits AS (
    SELECT file_name, line_no, arg_min(name, place) AS bad_column
    FROM cells
    WHERE field IS NOT NULL AND NOT CASE
        WHEN place <= 2 AND (try_cast(field[:10] AS DATE) IS NULL OR field[:4] = '0000') THEN false
        WHEN place = 1
            THEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC)?')
        WHEN place = 2 THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
        WHEN place <= 6 THEN true
        WHEN place <= 15 THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(field, '-?\d{1,16}(\.\d\d?)?')
    END
    GROUP BY ALL
)
SELECT file_name, line_no, line_text,
       CASE
           WHEN array_to_string(raw, ',') IS DISTINCT FROM line_text THEN 'quoting'
           WHEN len(raw) <> 16 THEN 'field_count'
           WHEN bad_column IS NOT NULL THEN 'bad_value'
       END AS reason,
       bad_column, fields
FROM unquoted LEFT JOIN misfits USING (file_name, line_no)
