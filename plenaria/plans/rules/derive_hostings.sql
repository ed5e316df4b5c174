WITH RECURSIVE typed AS (
    SELECT DISTINCT seq, venue_id,
           CASE WHEN regexp_full_match(payload.start_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(payload.start_date, '0000-')
                THEN TRY_CAST(payload.start_date AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(payload.end_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(payload.end_date, '0000-')
                THEN TRY_CAST(payload.end_date AS DATE) END AS end_date
    FROM requests WHERE verb = 'insert' AND entity = 'conference'
),
hosted AS (
    SELECT l.venue_id, max(end_date) AS latest_end
    FROM conference_links l JOIN conferences USING (conference_id)
    WHERE kind = 'hosting'
    GROUP BY l.venue_id
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY seq) AS turn
    FROM typed WHERE venue_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
),
steps (venue_id, turn, seq, earned, previous_end, latest_end) AS (
    SELECT venue_id, 0::BIGINT, NULL::BIGINT, false, NULL::DATE, latest_end
    FROM queue LEFT JOIN hosted USING (venue_id) WHERE turn = 1
    UNION ALL
    SELECT q.venue_id, q.turn, q.seq, (start_date <= latest_end) IS NOT TRUE, latest_end,
           CASE WHEN start_date <= latest_end THEN latest_end ELSE greatest(latest_end, end_date) END
    FROM steps s JOIN queue q ON q.venue_id = s.venue_id AND q.turn = s.turn + 1
)
SELECT seq, venue_id, previous_end FROM steps WHERE earned
