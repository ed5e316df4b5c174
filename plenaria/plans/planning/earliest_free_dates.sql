WITH sent AS (
    SELECT DISTINCT * EXCLUDE (payload), payload.* FROM requests WHERE verb = 'insert' AND entity = 'conference'
),
typed AS (
    SELECT seq, venue_id,
           CASE WHEN regexp_full_match(start_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(start_date, '0000-')
                THEN TRY_CAST(start_date AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(end_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(end_date, '0000-')
                THEN TRY_CAST(end_date AS DATE) END AS final_day
    FROM sent
),
wishes AS (
    SELECT * FROM typed WHERE venue_id IS NOT NULL AND first_day <= final_day
),
stays AS (
    SELECT * FROM conferences WHERE start_date <= end_date
),
offers AS (
    SELECT *, 0 AS delay FROM wishes
    UNION ALL
    SELECT wishes.*, CAST(end_date + 1 - first_day AS INTEGER)
    FROM wishes JOIN stays USING (venue_id)
    WHERE end_date >= first_day
)
SELECT seq, min(first_day + delay) AS free_start, min(final_day + delay) AS free_end, min(delay) AS delay_days
FROM offers o
WHERE NOT EXISTS (
    SELECT 1 FROM stays s
    WHERE s.venue_id = o.venue_id AND start_date <= final_day + delay AND end_date >= first_day + delay
)
GROUP BY seq
