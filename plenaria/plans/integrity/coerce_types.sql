WITH sent AS (
    SELECT DISTINCT seq, field_name, raw
    FROM (SELECT seq, payload.* FROM requests)
    UNPIVOT (raw FOR field_name IN (
        street_number, cost, birth_date, start_date, end_date, session_date, on_date, session_time
    ))
),
readings AS (
    SELECT seq, field_name,
           CASE WHEN regexp_full_match(raw, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(raw AS INTEGER) END AS as_int,
           CASE WHEN regexp_full_match(raw, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(raw, '0000-')
                THEN TRY_CAST(raw AS DATE) END AS as_date,
           CASE WHEN regexp_full_match(raw, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')
                THEN CAST(TRY_CAST(trim(raw) AS TIME) AS VARCHAR) END AS as_time
    FROM sent
),
typed AS (
    SELECT seq, field_name,
           CASE WHEN field_name IN ('street_number', 'cost') THEN as_int END AS int_value,
           CASE WHEN suffix(field_name, '_date') THEN as_date END AS date_value,
           CASE WHEN field_name = 'session_time' THEN as_time END AS time_value
    FROM readings
)
SELECT seq, field_name,
       int_value IS NOT NULL OR date_value IS NOT NULL OR time_value IS NOT NULL AS readable,
       int_value, date_value, time_value
FROM typed
