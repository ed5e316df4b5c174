WITH RECURSIVE typed AS (
    SELECT DISTINCT seq, payload.funder,
           CASE WHEN regexp_full_match(payload.cost, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(payload.cost AS INTEGER) END AS cost
    FROM requests WHERE verb = 'insert' AND entity = 'conference'
),
balances AS (
    SELECT funder, CAST(budget - coalesce(sum(cost), 0) AS BIGINT) AS available
    FROM funders LEFT JOIN conferences USING (funder)
    GROUP BY funder, budget
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY funder ORDER BY seq) AS turn
    FROM typed WHERE funder IS NOT NULL AND cost >= 0
),
steps (funder, turn, refused, budget_left) AS (
    SELECT funder, 0::BIGINT, false, available FROM balances WHERE available IS NOT NULL
    UNION ALL
    SELECT q.funder, q.turn, cost > budget_left, budget_left - CASE WHEN cost > budget_left THEN 0 ELSE cost END
    FROM steps s JOIN queue q ON q.funder = s.funder AND q.turn = s.turn + 1
),
decided AS (
    SELECT seq, turn, refused, budget_left FROM queue LEFT JOIN steps USING (funder, turn)
)
SELECT seq,
       CASE WHEN turn IS NULL THEN 'invalid' WHEN refused THEN 'over_budget' ELSE 'accepted' END AS outcome,
       budget_left
FROM typed LEFT JOIN decided USING (seq)
