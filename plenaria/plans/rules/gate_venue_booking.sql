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
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY seq) AS turn
    FROM typed WHERE venue_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
),
queue AS (
    SELECT *, EXISTS (
        SELECT 1 FROM conferences c
        WHERE c.venue_id = q.venue_id AND c.start_date <= q.end_date AND c.end_date >= q.start_date
    ) AS blocked
    FROM numbered q
),
steps (venue_id, turn, seq, held) AS (
    SELECT venue_id, 0::BIGINT, NULL::BIGINT, []::STRUCT(seq BIGINT, opens DATE, closes DATE)[]
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.venue_id, q.turn, q.seq,
           CASE WHEN blocked OR len([1 FOR h IN held IF h.opens <= end_date AND h.closes >= start_date]) > 0
                THEN held
                ELSE list_append(held, {seq: q.seq, opens: start_date, closes: end_date}) END
    FROM steps s JOIN queue q ON q.venue_id = s.venue_id AND q.turn = s.turn + 1
)
SELECT seq, typed.venue_id,
       CASE WHEN turn IS NULL THEN 'invalid' WHEN held[-1].seq = seq THEN 'accepted' ELSE 'venue_clash' END
           AS outcome
FROM typed LEFT JOIN steps USING (seq)
